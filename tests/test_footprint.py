"""Check that large vectors are not stored or shuffled when a smaller representation suffices. All photos are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark import TaskContext

from eyescreen.diagnoses import FLAG_COLUMNS
from eyescreen.operators import cases, similarity, vector_index
from eyescreen.operators.similarity import SearchSettings, nearest_neighbours
from eyescreen.plans import catalogue, search
from eyescreen.plans.photos import saved_models
from eyescreen.runtime import local_frame, shared_folder, repartition_if_small
from eyescreen.sources.inputs import read_table
from eyescreen.sources.photo_folder import read_image_folder
from eyescreen.sources.tables import KeyedTable
from tests.awkward_tables import fixed_tables
from tests.helpers import (
    assert_same_rows,
    encode_png,
    executed_plan,
    write_files,
    write_tables,
)
from tests.jpeg_files import solid_colour_jpeg
from tests.test_similarity import brute_force_top_k, search_points

PHOTO_COUNT = 60
VECTOR_BYTES = PHOTO_COUNT * 2082 * 8
SKETCH_BYTES = PHOTO_COUNT * 65 * 8


@pytest.fixture(scope="module")
def photo_dir(tmp_path_factory):
    """Write input tables with one photo and one request per eye. Photos are dark for healthy patients, bright otherwise."""
    rng = np.random.default_rng(0)
    photos = []
    exams = []
    requests = []
    for i in range(PHOTO_COUNT):
        patient_id = i // 2
        eye = ("left", "right")[i % 2]
        name = f"{i}.png"
        content = encode_png(rng.integers(0, 100, (6, 6, 3)) + 150 * (patient_id % 2))
        photos.append(
            {"image_id": i, "file_name": name, "modified_at": 0, "file_bytes": content}
        )
        requests.append({"request_id": i, "upload_name": name, "upload_bytes": content})
        diagnoses = {
            "diagnostic_label": "NG"[patient_id % 2],
            FLAG_COLUMNS[0]: str(patient_id % 2),
        }
        exams.append(
            {
                "exam_id": i,
                "patient_id": patient_id,
                "eye": eye,
                f"{eye}_fundus": name,
                **diagnoses,
            }
        )
    tables = {
        **fixed_tables(),
        "fundus_images": photos,
        "exams": exams,
        "prediction_requests": requests,
    }
    return write_tables(tmp_path_factory.mktemp("photos"), **tables)


@pytest.fixture
def checkpointed(spark):
    """Return a callable that reports the number of bytes checkpointed since the test started."""
    shared_folder(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing = set(checkpoint_dir.iterdir())
    return lambda: sum(
        file.stat().st_size
        for path in set(checkpoint_dir.iterdir()) - existing
        for file in path.glob("part-*")
    )


def read_input_tables(spark, data_dir):
    return read_table(spark, data_dir, "exams"), read_table(
        spark, data_dir, "fundus_images"
    )


def test_search_is_exact_with_sources_unrepresentative_sample_and_oversized_cells(
    spark,
):
    rng = np.random.default_rng(1)
    point_sets = [
        [(n, "ab"[n % 2], rng.normal(size=5).tolist()) for n in range(size)]
        for size in (20, 60)
    ]

    def make_points_df(points):
        rows = [
            (*point, np.array(point[2]).tobytes() if point[0] % 3 else None)
            for point in points
        ]
        return local_frame(
            spark, rows, "id bigint, group string, vector array<double>, source binary"
        )

    matches_df = nearest_neighbours(
        make_points_df(point_sets[0] * 2),
        make_points_df(point_sets[1]),
        5,
        exact=True,
        settings=SearchSettings(cell_size=15, probes=1, tile_size=3, sketch_width=3),
        sample=make_points_df(point_sets[1][:1]),
        restore=lambda sources: np.stack(
            [np.frombuffer(source.as_py()) for source in sources]
        ),
    )
    rows = matches_df.select(
        "query_id", "match_rank", "candidate_id", "group", "similarity"
    ).collect()
    assert_same_rows(rows, brute_force_top_k(*point_sets, 5))


def test_photo_search_finds_unsampled_photos_without_storing_vectors(
    spark, photo_dir, checkpointed, monkeypatch
):
    monkeypatch.setattr(search, "_SAMPLED_PHOTOS", 10, raising=False)
    matches_df = search.similar_images_approx(spark, photo_dir)
    top_matches = {
        (row.request_id, row.image_id)
        for row in matches_df.collect()
        if row.match_rank == 1
    }
    assert top_matches == {(i, i) for i in range(PHOTO_COUNT)}
    assert checkpointed() < VECTOR_BYTES


def test_approximate_photo_search_leaves_no_files_or_sketches_on_disk(
    spark, photo_dir, checkpointed
):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    matches_df = search.similar_images_approx(spark, photo_dir)
    assert len(matches_df.collect()) == PHOTO_COUNT * search.SIMILAR_PHOTOS
    assert checkpointed() < SKETCH_BYTES
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_exact_search_resolves_near_ties_without_checkpointing_sources(
    spark, checkpointed
):
    rng = np.random.default_rng(2)
    padding_bytes = 10_000
    point_sets = [
        [(n, "ab"[n % 2], rng.normal(1, 3e-3, 5).tolist()) for n in range(size)]
        for size in (20, 60)
    ]

    def serialize_with_padding(vector):
        return np.array(vector).tobytes() + rng.bytes(padding_bytes)

    def make_points_df(points):
        rows = [
            (*point, serialize_with_padding(point[2]) if point[0] % 3 else None)
            for point in points
        ]
        return local_frame(
            spark, rows, "id bigint, group string, vector array<double>, source binary"
        )

    queries_df, candidates_df = map(make_points_df, point_sets)
    tables = queries_df.union(queries_df), candidates_df
    matches_df = nearest_neighbours(
        *tables,
        5,
        exact=True,
        settings=SearchSettings(cell_size=4, probes=1),
        sample=candidates_df,
        restore=lambda sources: np.stack(
            [np.frombuffer(source.as_py(), count=5) for source in sources]
        ),
        sources=tables,
    )
    rows = matches_df.select(
        "query_id", "match_rank", "candidate_id", "group", "similarity"
    ).collect()
    assert_same_rows(rows, brute_force_top_k(*point_sets, 5))
    assert checkpointed() < 10 * padding_bytes


def test_approximate_matches_are_the_same_with_and_without_bounds(spark, monkeypatch):
    rng = np.random.default_rng(3)
    point_sets = [
        [(n, "a", rng.normal(size=5).tolist()) for n in range(size)]
        for size in (30, 120)
    ]
    options = {
        "exact": False,
        "settings": SearchSettings(cell_size=10, probes=2, sketch_width=4),
    }
    without_bounds = search_points(spark, point_sets, **options).collect()
    monkeypatch.setattr(similarity, "_SKETCHES_PER_HEAVY_QUERY", 0)
    assert_same_rows(
        search_points(spark, point_sets, **options).collect(), without_bounds
    )


def test_photo_search_repartitions_only_when_cores_would_be_idle(spark):
    cores = spark.sparkContext.defaultParallelism
    for num_partitions in (1, cores):
        files_df = spark.range(10 * cores, numPartitions=num_partitions).selectExpr(
            "id", "binary(string(id)) AS file_bytes"
        )
        assert (
            "Exchange"
            in executed_plan(
                repartition_if_small(search._skip_repartition_if_balanced(files_df))
            )
        ) == (2 * num_partitions < cores)


def test_index_shuffles_one_partial_aggregate_per_core(spark):
    def count_by_partition(batch):
        return np.array([TaskContext.get().partitionId()]), np.array([[batch.num_rows]])

    cores = spark.sparkContext.defaultParallelism
    partition_ids, counts = vector_index._sum_by_key(
        spark.range(30 * cores, numPartitions=3 * cores), count_by_partition
    )
    assert len(partition_ids) == cores and counts.sum() == 30 * cores


def test_truncated_files_are_looked_up_once_per_task(spark, tmp_path):
    files = {
        "whole.jpg": solid_colour_jpeg(8, 2, 77),
        "cut.jpg": solid_colour_jpeg(8, 2, 77)[:-3],
    }
    plan = executed_plan(read_image_folder(spark, write_files(tmp_path, files)))
    assert plan.index("BroadcastHashJoin") < plan.index("Coalesce")


def test_small_files_are_joined_before_feature_extraction(
    spark, photo_dir, no_broadcast
):
    word_vectors_df = read_table(spark, photo_dir, "word_vectors")
    catalogue_df = catalogue.build_catalogue_rows(
        *read_input_tables(spark, photo_dir),
        saved_models(spark, photo_dir),
        word_vectors_df,
    )
    assert executed_plan(catalogue_df).index("MapInArrow") < executed_plan(
        catalogue_df
    ).index("Exchange")
    assert sorted(row.image_id for row in catalogue_df.collect()) == list(
        range(PHOTO_COUNT)
    )


def test_exams_without_a_photo_are_dropped_before_the_shuffle(
    spark, photo_dir, any_size, monkeypatch
):
    (exams_df, archive_df), shuffled_counts, keep_first = (
        read_input_tables(spark, photo_dir),
        [],
        cases.keep_first,
    )
    monkeypatch.setattr(
        cases,
        "keep_first",
        lambda df, *args: shuffled_counts.append(df.count()) or keep_first(df, *args),
    )
    eyes_df = cases.labelled_eyes(
        exams_df, cases.latest_files(archive_df.filter("image_id < 5"))
    )
    assert sorted(row.exam_id for row in eyes_df.collect()) == list(range(5))
    assert shuffled_counts[0] < 10


def test_stored_vectors_are_compressed_losslessly(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(PHOTO_COUNT, 2082))
    table = KeyedTable(spark, str(tmp_path), "id")
    rows = list(enumerate(vectors.tolist()))
    table.append(local_frame(spark, rows, "id int, features array<double>").coalesce(1))
    assert sorted(table.read().collect()) == rows
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 0.98 * vectors.nbytes
    )
