import numpy as np
import pytest
from numpy.testing import assert_allclose

from eyescreen.models.features import ImageFeatures, Scaler
from eyescreen.plans import features, features_sql, photos
from eyescreen.sources.tables import Table
from tests import brute_force
from tests.helpers import collect_by_key, executed_plan, run_sql, setting, table_rows

FEATURE_JOBS = [
    photos.grayscale_images,
    photos.augment_images,
    photos.colour_histograms,
    photos.texture_histograms,
    photos.image_tensors,
    photos.image_embeddings,
    photos.pixel_vectors,
    photos.image_feature_vectors,
]


@pytest.fixture(scope="module")
def readable(awkward_dir, pixels_of):
    """Return the pixels of each readable photo in the edge-case dataset, keyed by image ID."""
    rows = table_rows(awkward_dir, "fundus_images")
    return {
        row["image_id"]: pixels_of[row["file_bytes"]]
        for row in rows
        if row["file_bytes"] in pixels_of
    }


def assert_vectors(df, column, photos_by_id, reference_fn):
    """Assert that exactly the readable photos have the expected vectors, bit-identical for duplicate photos."""
    rows, seen = collect_by_key(df, "image_id"), {}
    assert rows.keys() == photos_by_id.keys()
    for image_id, photo in photos_by_id.items():
        if id(photo) not in seen:
            assert_allclose(rows[image_id][column], reference_fn(photo), atol=1e-11)
        assert (
            seen.setdefault(id(photo), rows[image_id][column]) == rows[image_id][column]
        )


@pytest.mark.parametrize(
    ("job", "column", "expected_of"),
    [
        (photos.colour_histograms, "histogram", brute_force.colour),
        (photos.texture_histograms, "histogram", brute_force.texture),
        (
            photos.pixel_vectors,
            "pixel_vector",
            lambda photo: brute_force.pixel_vector(photo)[:2082],
        ),
        (
            photos.image_tensors,
            "channel_means",
            lambda photo: brute_force.tensor(photo).mean(axis=(0, 1)),
        ),
        (
            photos.image_tensors,
            "row_means",
            lambda photo: brute_force.tensor(photo).mean(axis=(1, 2)),
        ),
        (
            photos.image_tensors,
            "column_means",
            lambda photo: brute_force.tensor(photo).mean(axis=(0, 2)),
        ),
    ],
)
def test_vectors_match_reference(
    spark, awkward_dir, readable, job, column, expected_of
):
    assert_vectors(job(spark, awkward_dir), column, readable, expected_of)


def test_embeddings_and_features_match_reference(
    spark, awkward_dir, readable, plain_models
):
    assert_vectors(
        photos.image_embeddings(spark, awkward_dir),
        "embedding",
        readable,
        plain_models.embedding,
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        assert_vectors(
            photos.image_feature_vectors(spark, awkward_dir),
            "features",
            readable,
            plain_models.features,
        )


def test_grayscale(spark, awkward_dir, readable):
    rows = collect_by_key(photos.grayscale_images(spark, awkward_dir), "image_id")
    assert rows.keys() == readable.keys()
    for image_id, photo in readable.items():
        assert rows[image_id][1:] == (
            *photo.shape[:2],
            bytes(brute_force.gray(photo).ravel().tolist()),
        )


def test_augmentation_flips_and_rotates_losslessly(spark, awkward_dir, readable):
    rows = collect_by_key(
        photos.augment_images(spark, awkward_dir), "image_id", "variant_name"
    )
    assert len(rows) == 6 * len(readable)
    for image_id, photo in readable.items():
        variants = {
            "original": photo,
            "flip_horizontal": np.fliplr(photo),
            "flip_vertical": np.flipud(photo),
            "rotate_90": photo[::-1].swapaxes(0, 1),
            "rotate_180": photo[::-1, ::-1],
            "rotate_270": photo[:, ::-1].swapaxes(0, 1),
        }
        for name, expected in variants.items():
            assert rows[image_id, name][3:] == (*expected.shape[:2], expected.tobytes())


def test_custom_network_receives_full_tensor(spark, awkward_dir, readable):
    class CornerPixelNetwork:
        width, batch_size, block = 3, 4, 1

        def __call__(self, tensors):
            return tensors[:, 223, 223]

    embeddings_df = photos.image_embeddings(spark, awkward_dir, CornerPixelNetwork())
    assert_vectors(
        embeddings_df,
        "embedding",
        readable,
        lambda photo: brute_force.tensor(photo)[223, 223],
    )


def test_rejects_scaler_dimension_mismatch(spark, awkward_dir):
    with pytest.raises(ValueError, match="scaler takes 7 values"):
        ImageFeatures(
            photos.saved_models(spark, awkward_dir).network,
            Scaler(np.zeros(7), np.ones(7)),
        )


def test_eye_feature_table(
    spark, awkward_dir, features_of, plain_models, tmp_path, any_size
):
    bytes_by_id = {
        row["image_id"]: row["file_bytes"]
        for row in table_rows(awkward_dir, "fundus_images")
    }
    expected = run_sql(
        f"""SELECT file_name, patient_id, exam_id, image_id, label, keywords, features
        FROM ({features_sql.LABELLED_PHOTOS}) JOIN ({features_sql.ENCODE_DEMOGRAPHICS}) USING (exam_id)""",
        awkward_dir,
    ).fetchall()
    Table(spark, str(tmp_path)).replace(spark.range(3))
    rows = collect_by_key(
        features.eye_feature_table(spark, awkward_dir, str(tmp_path)), "file_name"
    )
    assert len(rows) == len(expected) > 0
    for (
        file_name,
        patient_id,
        exam_id,
        image_id,
        label,
        keywords,
        demographics,
    ) in expected:
        row, text_vector = rows[file_name], plain_models.text_vector(keywords)
        assert row[1:5] == (patient_id, exam_id, image_id, "NDGCAHMO".index(label))
        assert_allclose(
            row.image_features, features_of[bytes_by_id[image_id]], atol=1e-11
        )
        assert row.text_features == (
            None if text_vector is None else pytest.approx(text_vector)
        )
        assert row.demographic_features == demographics


@pytest.mark.parametrize(
    "job", [*FEATURE_JOBS, photos.fit_embedding_scaler, features.eye_feature_table]
)
def test_empty_archive_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize("job", FEATURE_JOBS)
def test_large_archive_is_decoded_once_without_shuffle(
    spark, small_dir, monkeypatch, job
):
    monkeypatch.setattr("eyescreen.runtime.estimated_bytes", lambda _: 100 * 2**40)
    plan = executed_plan(job(spark, small_dir))
    assert "Exchange" not in plan and plan.count("MapInArrow") == 1
