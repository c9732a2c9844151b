import numpy as np
import pytest
from numpy.testing import assert_allclose

from eyescreen.diagnoses import LETTERS
from eyescreen.plans import catalogue, features, prediction
from eyescreen.runtime import materialize
from eyescreen.sources.summary_stores import open_store
from tests.helpers import collect_by_key


@pytest.fixture(scope="module")
def published(spark, awkward_dir):
    return materialize(catalogue.eye_catalogue_publish(spark, awkward_dir))


def test_catalogue_joins_metadata_predictions_and_features(
    spark, awkward_dir, published
):
    rows = collect_by_key(published, "file_name")
    metadata = collect_by_key(features.labelled_photos(spark, awkward_dir), "file_name")
    feature_rows = collect_by_key(
        features.eye_feature_table(spark, awkward_dir), "file_name"
    )
    predictions = collect_by_key(
        prediction.classify_archive(spark, awkward_dir), "image_id"
    )
    assert rows and rows.keys() == metadata.keys()
    for name, row in rows.items():
        assert all(
            row[column] == metadata[name][column] for column in published.columns[:8]
        )
        assert (row.predicted_class, row.confidence) == (
            predictions[row.image_id][4],
            max(predictions[row.image_id][5]),
        )
        *_, image, text, demographic = feature_rows[name]
        assert_allclose(
            row.features, image + (text or [0] * 16) + demographic, atol=1e-12
        )


@pytest.mark.parametrize(
    "destination", ["{}", "jdbc:derby:memory:catalogue;create=true"]
)
def test_catalogue_round_trips_and_filters_in_each_store(
    spark, published, tmp_path, destination
):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    eye_catalogue = catalogue.EyeCatalogue(
        open_store(spark, destination.format(tmp_path))
    )
    rows = collect_by_key(published, "file_name")
    eye_catalogue.replace(published.replace(next(iter(rows)), "old.png"))
    assert collect_by_key(eye_catalogue.replace(published), "file_name") == rows
    target = next(row for row in rows.values() if row.age and row.sex)
    assert collect_by_key(
        eye_catalogue.find(min_age=target.age, sex=target.sex), "file_name"
    ) == {
        name: row
        for name, row in rows.items()
        if row.sex == target.sex and row.age is not None and row.age >= target.age
    }
    matches = eye_catalogue.find(
        max_age=target.age, label=target.label, predicted_class=target.predicted_class
    ).collect()
    assert target in matches and {row[7:9] for row in matches} == {target[7:9]}


@pytest.mark.parametrize(
    "job", [catalogue.eye_catalogue_publish, prediction.classify_camera_photos]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
