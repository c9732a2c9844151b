from collections import defaultdict

import numpy as np
import pytest

from eyescreen.operators import vector_index
from eyescreen.operators.similarity import SearchSettings, nearest_neighbours
from eyescreen.plans import search
from tests.helpers import assert_same_rows, collect_by_key, executed_plan, table_rows

POINT_SCHEMA = "id bigint, group string, vector array<double>"
FINE_GRAINED_SETTINGS = SearchSettings(
    cell_size=12, probes=2, tile_size=10, sketch_width=3
)


def brute_force_top_k(queries, candidates, k):
    """Yield the top k candidates in each query's group by cosine similarity.

    Inputs are (id, group, vector) tuples; outputs are (query_id, rank, candidate_id, group, similarity).
    """
    by_group = defaultdict(list)
    for candidate_id, group, vector in candidates:
        by_group[group].append(
            (candidate_id, np.divide(vector, np.linalg.norm(vector)))
        )
    for query_id, group, vector in queries:
        scored = sorted(
            (-round(unit @ vector / np.linalg.norm(vector), 6), id_)
            for id_, unit in by_group[group]
        )
        for rank, (neg_similarity, candidate_id) in enumerate(scored[:k], start=1):
            yield query_id, rank, candidate_id, group, -neg_similarity


@pytest.fixture(scope="module")
def points():
    """Return queries and candidates in a large group (one third duplicates), a tiny group and unmatched groups."""
    rng = np.random.default_rng(5)
    duplicate_vector = rng.normal(size=5)

    def sample(group_sizes, duplicate_count):
        samples = [
            (group, rng.normal(size=5))
            for group, size in group_sizes.items()
            for _ in range(size)
        ]
        samples += [("large", duplicate_vector)] * duplicate_count + [
            ("large", duplicate_vector * 2)
        ] * 3
        ids = rng.permutation(len(samples)).tolist()
        return [
            (point_id, group, vector.tolist())
            for point_id, (group, vector) in zip(ids, samples, strict=True)
        ]

    return sample({"large": 150, "tiny": 5, "unmatched": 2}, 75), sample(
        {"large": 600, "tiny": 3, "unasked": 9}, 300
    )


def search_points(spark, points, **options):
    queries_df, candidates_df = (
        spark.createDataFrame(rows, POINT_SCHEMA) for rows in points
    )
    matches_df = nearest_neighbours(queries_df, candidates_df, 5, **options)
    return matches_df.select(
        "query_id", "match_rank", "candidate_id", "group", "similarity"
    )


@pytest.mark.parametrize(
    "settings",
    [SearchSettings(), FINE_GRAINED_SETTINGS, SearchSettings(cell_size=2, probes=1)],
    ids=str,
)
def test_exact_search_matches_brute_force(spark, points, settings):
    result = search_points(spark, points, exact=True, settings=settings)
    assert_same_rows(result.collect(), brute_force_top_k(*points, 5))
    assert "Cartesian" not in executed_plan(
        result
    ) and "NestedLoop" not in executed_plan(result)


def test_exact_search_without_broadcasts(spark, points, no_broadcast, many_partitions):
    result = search_points(spark, points, exact=True, settings=FINE_GRAINED_SETTINGS)
    assert_same_rows(result.collect(), brute_force_top_k(*points, 5))


def test_approximate_search_returns_all_ranks_with_small_cells(spark, points):
    result = search_points(
        spark, points, exact=False, settings=SearchSettings(cell_size=2, probes=1)
    )
    assert collect_by_key(result, "query_id", "match_rank").keys() == {
        row[:2] for row in brute_force_top_k(*points, 5)
    }


def test_two_level_index_bounds_cell_size_and_rejects_too_many_cells(
    spark, points, monkeypatch
):
    candidates_df = spark.createDataFrame(points[1][:600], POINT_SCHEMA)
    sketches_df = candidates_df.select(
        "id", "group", vector_index.fit_sketch_projection(candidates_df, 5, 5)
    )
    assignments_df, index = vector_index.build_index(sketches_df, 6, cell_size=6)
    branches, cells = index.levels
    assert len(branches.sizes) == 10 and 100 <= len(cells.sizes) < 110
    assert assignments_df.count() == cells.sizes.sum() == 600 and cells.sizes.max() < 24
    monkeypatch.setattr(vector_index, "MAX_MODEL_BYTES", 1000)
    with pytest.raises(ValueError, match="100 cells is too large"):
        vector_index.build_index(sketches_df, 6, cell_size=6)


def test_similar_images(spark, awkward_dir, features_of, plain_models):
    def build_points(rows, id_col, bytes_col):
        vectors = {
            row[id_col]: features_of[row[bytes_col]]
            for row in rows
            if row[bytes_col] in features_of
        }
        return [
            (point_id, plain_models.classify("image", vector)[1], vector)
            for point_id, vector in vectors.items()
        ]

    named_uploads = [
        row
        for row in table_rows(awkward_dir, "prediction_requests")
        if row["upload_name"]
    ]
    candidates = build_points(
        table_rows(awkward_dir, "fundus_images"), "image_id", "file_bytes"
    )
    expected = brute_force_top_k(
        build_points(named_uploads, "request_id", "upload_bytes"), candidates, 5
    )
    assert_same_rows(search.similar_images(spark, awkward_dir).collect(), expected)


def test_approximate_search_has_high_recall(spark, sample_dir):
    exact = collect_by_key(
        search.similar_images(spark, sample_dir), "request_id", "match_rank"
    )
    settings = SearchSettings(cell_size=16)
    approx = collect_by_key(
        search.similar_images_approx(spark, sample_dir, settings),
        "request_id",
        "match_rank",
    )
    assert approx.keys() == exact.keys()
    kth_similarity = {
        request_id: exact[request_id, rank].similarity
        for request_id, rank in sorted(exact)
    }
    assert (
        np.mean(
            [
                row.similarity >= kth_similarity[row.request_id] - 1e-4
                for row in approx.values()
            ]
        )
        >= 0.9
    )


def test_empty_input_returns_no_matches(spark, empty_dir):
    assert search.similar_images(spark, empty_dir).collect() == []
