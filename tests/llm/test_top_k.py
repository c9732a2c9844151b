import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eyescreen.llm import jobs, top_k
from eyescreen.runtime import local_frame
from tests.helpers import executed_plan, table_rows


def brute_force_top_k(queries, items, k):
    for query_id, query in queries:
        candidates = (item for item in items if item[0] != query_id)
        scores = sorted(
            (-sum(map(math.prod, zip(query, vector))), item_id)
            for item_id, vector in candidates
        )
        yield from (
            (query_id, rank, item_id, -score)
            for rank, (score, item_id) in enumerate(scores[:k], start=1)
        )


def search(spark, queries, items, k, **size_options):
    schema = "vec_id long, vector array<long>, id string, score string"
    input_dfs = (
        local_frame(spark, [(*row, "extra", "extra") for row in rows], schema)
        for rows in (queries, items)
    )
    result_df = top_k.top_inner_products(*input_dfs, k, **size_options)
    assert "Cartesian" not in executed_plan(
        result_df
    ) and "NestedLoop" not in executed_plan(result_df)
    return sorted(map(tuple, result_df.collect()))


def make_clustered_vectors(count):
    """Generate vectors with tightly clustered directions and widely varying norms to exercise both pruning strategies."""
    rng = np.random.default_rng(0)
    directions = (
        rng.normal(size=(12, 6))[rng.integers(12, size=count)]
        + rng.normal(size=(count, 6)) / 20
    )
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return (directions * rng.choice([5, 50, 500], (count, 1))).astype(int)


def test_search_matches_brute_force_across_partitions_with_duplicate_vectors(spark):
    vectors = [
        *make_clustered_vectors(600).tolist(),
        *[[400, 0, 0, 0, 0, 1]] * 300,
        [0] * 6,
        [],
        [7, -7],
    ]
    items = list(
        zip(
            np.random.default_rng(1).permutation(len(vectors)).tolist(),
            vectors,
            strict=True,
        )
    )
    queries = [*items[::23], *items[-3:]]
    assert search(spark, queries, items, 7, shelf_size=100, block_size=4) == sorted(
        brute_force_top_k(queries, items, 7)
    )


def test_search_partitions_queries_and_terminates_early(spark, monkeypatch):
    items = list(enumerate(make_clustered_vectors(600).tolist()))
    scanned_ranges = []

    def sweep_spy(
        active_queries,
        count,
        partitions,
        scan_range,
        *sizes,
        original_sweep=top_k._sweep,
    ):
        scanned_ranges.append(scan_range)
        return original_sweep(active_queries, count, partitions, scan_range, *sizes)

    monkeypatch.setattr(top_k, "_sweep", sweep_spy)
    queries = items[::4]
    assert len(queries) > 4 * top_k._BLOCKS_PER_LANE
    assert search(spark, queries, items, 3, shelf_size=10, block_size=1) == sorted(
        brute_force_top_k(queries, items, 3)
    )
    assert (
        scanned_ranges[:2] == [range(1), range(1, 8)]
        and len(scanned_ranges) == 3
        and scanned_ranges[2].stop < 30
    )


def test_norm_and_coordinate_pruning_reduce_candidates_without_changing_results(
    monkeypatch,
):
    matrix = make_clustered_vectors(9000)
    candidate_counts = {"_by_length": [], "_by_coordinates": []}
    matrix = matrix[np.argsort(-np.linalg.norm(matrix, axis=1), kind="stable")]
    batch = top_k._VectorBatch(np.arange(9000), np.arange(9000), matrix)
    for name, counts in candidate_counts.items():

        def prune_spy(*args, prune=getattr(top_k, name), counts=counts):
            counts.append(len((candidates := prune(*args))[0]))
            return candidates

        monkeypatch.setattr(top_k, name, prune_spy)
    (rows, ids, scores), _ = top_k._search_bucket(
        batch[:10], np.full(10, -(2**63)), batch, 3
    )
    items = list(enumerate(matrix.tolist()))
    assert list(zip(rows, [1, 2, 3] * 10, ids, scores, strict=True)) == list(
        brute_force_top_k(items[:10], items, 3)
    )
    assert (
        len(candidate_counts["_by_length"]) == 1
        and 0 < sum(candidate_counts["_by_coordinates"]) < 10 * 9000 / 20
    )


def test_search_handles_nulls_duplicates_and_large_values(spark):
    large = 2**30 + 1
    items = [
        (1, [large]),
        (2, [large - 2]),
        (3, [-5]),
        (3, [-5]),
        (None, [1]),
        (4, None),
        (5, [None]),
        (6, [2**40]),
    ]
    expected = [
        (1, 1, 2, large * (large - 2)),
        (1, 2, 3, -5 * large),
        (1, 3, 3, -5 * large),
    ]
    assert search(spark, [items[0], items[0], *items[4:]], items, 20) == expected


@pytest.mark.parametrize(
    ("queries", "items"),
    [([], []), ([(1, [1])], []), ([], [(1, [1])]), ([(1, [1])], [(1, [1])])],
)
def test_empty_input_or_self_match_returns_no_rows(spark, queries, items):
    assert search(spark, queries, items, 3) == []


def test_job_matches_brute_force(spark, small_dir, tmp_path):
    rows = table_rows(small_dir, "embeddings")
    invalid_embeddings = [
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
        [1e30],
    ]
    invalid_rows = [
        {"vec_id": -20 * index, "embedding": values}
        for index, values in enumerate(invalid_embeddings, start=1)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows + invalid_rows), tmp_path / "embeddings.parquet"
    )
    items = [
        (row["vec_id"], [math.floor(64 * value) for value in row["embedding"]])
        for row in rows
    ]
    expected = brute_force_top_k(
        [item for item in items if item[0] % 20 == 0], items, 20
    )
    assert sorted(
        map(tuple, jobs.nearest_embeddings(spark, str(tmp_path)).collect())
    ) == sorted(expected)
