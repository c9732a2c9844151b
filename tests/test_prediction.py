import numpy as np
import pytest
from numpy.testing import assert_allclose

from eyescreen.diagnoses import SERVING_CLASS_OF, SERVING_CLASSES
from eyescreen.plans import features_sql, intake_sql, photos, prediction
from eyescreen.sources.inputs import read_table
from eyescreen.sources.upload_store import UploadStore
from tests import brute_force
from tests.awkward_tables import fixed_tables
from tests.helpers import collect_by_key, run_sql, table_rows, write_tables
from tests.jpeg_files import solid_colour_jpeg


@pytest.fixture(scope="module")
def requests(awkward_dir):
    """Return the deduplicated edge-case requests with their stored names, keyed by request ID."""
    sql = f"SELECT form_id, stored_name FROM ({intake_sql.UPLOAD_NAMES}) WHERE slot = 'request'"
    stored_names = dict(run_sql(sql, awkward_dir).fetchall())
    rows = table_rows(awkward_dir, "prediction_requests")
    return {
        row["request_id"]: {**row, "stored_name": stored_names[row["request_id"]]}
        for row in rows
    }


def assert_latest_uploads_stored(spark, path, requests):
    sorted_requests = sorted(
        requests.values(), key=lambda row: (row["requested_at"], row["request_id"])
    )
    expected = {
        row["stored_name"]: row["upload_bytes"]
        for row in sorted_requests
        if row["stored_name"]
    }
    assert {
        row.stored_name: row.file_bytes
        for row in UploadStore(spark, path).files().collect()
    } == expected


def test_requests_are_routed_by_diagnostic_text(
    spark, awkward_dir, requests, features_of, plain_models, tmp_path, any_size
):
    responses = collect_by_key(
        prediction.classify_requests(spark, awkward_dir, str(tmp_path)), "request_id"
    )
    assert responses.keys() == requests.keys()
    assert {(row.status, row.model_name) for row in responses.values()} == {
        ("ok", "image"),
        ("ok", "image_text"),
        ("no_image", None),
        ("unreadable", None),
    }
    for request_id, row in requests.items():
        response = responses[request_id]
        name = row["stored_name"]
        features = features_of.get(row["upload_bytes"])
        if name is None or features is None:
            assert response[1:] == (
                name,
                "unreadable" if name else "no_image",
                None,
                None,
                None,
                None,
            )
            continue
        text_vec = plain_models.text_vector(row["diagnostic_text"])
        model, inputs = (
            ("image", features)
            if text_vec is None
            else ("image_text", np.concatenate([features, text_vec]))
        )
        class_index, class_name, probabilities = plain_models.classify(model, inputs)
        assert response[1:6] == (name, "ok", model, class_index, class_name)
        assert_allclose(response.probabilities, probabilities, atol=1e-11)
    assert_latest_uploads_stored(spark, str(tmp_path), requests)


def collect_format_agnostic_responses(spark, data_dir, store_path):
    requests_df, words_df = (
        read_table(spark, data_dir, name)
        for name in ("prediction_requests", "word_vectors")
    )
    models = photos.saved_models(spark, data_dir)
    result = prediction.serve_requests(
        requests_df, models, words_df, UploadStore(spark, store_path), any_format=True
    )
    return collect_by_key(result, "request_id")


def test_jpeg_requests_are_routed_by_diagnostic_text(
    spark, requests, plain_models, tmp_path, any_size
):
    # The photo and its corrupt variants are synthetic.
    jpeg = solid_colour_jpeg(8, 5, 77)
    word = fixed_tables()["word_vectors"][0]["token"]
    cases = [
        ("a.jpg", jpeg, None),
        ("b.png", jpeg, word),
        (None, jpeg, word),
        ("c", jpeg[:-2], word),
        ("d", None, ""),
    ]
    timestamp = next(iter(requests.values()))["requested_at"]
    rows = [
        dict(
            request_id=i,
            requested_at=timestamp,
            upload_name=name,
            upload_bytes=content,
            diagnostic_text=text,
        )
        for i, (name, content, text) in enumerate(cases)
    ]
    data_dir = write_tables(
        tmp_path / "data", prediction_requests=rows * 3, **fixed_tables()
    )
    responses = collect_format_agnostic_responses(spark, data_dir, f"{tmp_path}/store")
    features = plain_models.features(np.full((8, 5, 3), 77, np.uint8))
    inputs = {
        "image": features,
        "image_text": np.concatenate([features, plain_models.text_vector(word)]),
    }
    for request_id, model in enumerate(inputs):
        class_index, class_name, probabilities = plain_models.classify(
            model, inputs[model]
        )
        assert responses[request_id][1:6] == (
            cases[request_id][0],
            "ok",
            model,
            class_index,
            class_name,
        )
        assert_allclose(responses[request_id].probabilities, probabilities, atol=1e-11)
    statuses = ("no_image", "unreadable", "unreadable")
    assert [responses[request_id][2:] for request_id in (2, 3, 4)] == [
        (status, *[None] * 4) for status in statuses
    ]
    requests_by_id = {
        row["request_id"]: {**row, "stored_name": row["upload_name"]} for row in rows
    }
    assert_latest_uploads_stored(spark, f"{tmp_path}/store", requests_by_id)


def test_format_agnostic_serving_handles_empty_input(spark, empty_dir, tmp_path):
    assert collect_format_agnostic_responses(spark, empty_dir, str(tmp_path)) == {}


def test_only_undiagnosed_requests_are_classified_by_pixels(
    spark, awkward_dir, requests, pixels_of, plain_models, tmp_path
):
    responses = collect_by_key(
        prediction.classify_requests_by_pixels(spark, awkward_dir, str(tmp_path)),
        "request_id",
    )
    assert responses.keys() == requests.keys()
    assert {row.status for row in responses.values()} == {
        "ok",
        "no_image",
        "has_diagnosis",
        "unreadable",
    }
    for request_id, row in requests.items():
        if row["stored_name"] is None:
            expected = ("no_image", None, None, None)
        elif row["diagnostic_text"]:
            expected = ("has_diagnosis", None, None, None)
        elif row["upload_bytes"] not in pixels_of:
            expected = ("unreadable", None, None, None)
        else:
            vector = brute_force.pixel_vector(pixels_of[row["upload_bytes"]])[:2082]
            class_index, class_name, probabilities = plain_models.classify(
                "pixel", vector
            )
            expected = (
                "ok",
                class_index,
                class_name,
                pytest.approx(probabilities.max()),
            )
        assert responses[request_id][2:] == expected
    assert_latest_uploads_stored(spark, str(tmp_path), requests)


def test_deployed_classifier_metrics_match_reference(spark, data_dir):
    predictions = collect_by_key(
        prediction.classify_archive(spark, data_dir), "image_id"
    )
    assert len(predictions) == len(table_rows(data_dir, "fundus_images"))
    labels = run_sql(
        f"SELECT image_id, label FROM ({features_sql.LABELLED_PHOTOS})", data_dir
    ).fetchall()
    y_true = [SERVING_CLASS_OF[label] for _, label in labels]
    scored = [predictions[image_id] for image_id, _ in labels]
    y_pred = [row.class_name for row in scored]
    classes = brute_force.Models(table_rows(data_dir, "saved_models")).rows["image"][
        "class_names"
    ]

    metrics = collect_by_key(
        prediction.classification_metrics(spark, data_dir), "class_name"
    )
    auc_by_class = collect_by_key(
        prediction.classifier_class_auc(spark, data_dir), "class_name"
    )
    assert metrics.keys() == {*SERVING_CLASSES, "overall"} and auc_by_class.keys() == {
        *SERVING_CLASSES
    }
    accuracy, *scores = (
        brute_force.weighted_scores(y_true, y_pred) if labels else [0] * 4
    )
    counts = (len(labels), len(labels), accuracy * len(labels))
    assert metrics["overall"][1:] == pytest.approx((*counts, *scores, accuracy))
    for name in SERVING_CLASSES:
        n_true = y_true.count(name)
        n_pred = y_pred.count(name)
        tp = list(zip(y_true, y_pred, strict=True)).count((name, name))
        class_scores = (
            (tp / n_pred, tp / n_true, 2 * tp / (n_true + n_pred)) if tp else (0, 0, 0)
        )
        assert metrics[name][1:] == pytest.approx(
            (n_true, n_pred, tp, *class_scores, None)
        )
        auc = brute_force.auc(
            [row.probabilities[classes.index(name)] for row in scored],
            [y == name for y in y_true],
        )
        assert auc_by_class[name][1:] == pytest.approx(
            (n_true, len(labels) - n_true, auc)
        )


def test_features_are_compatible_with_deployed_models(spark, sample_dir):
    scaled = np.array(
        [
            row.features[:2048]
            for row in photos.image_feature_vectors(spark, sample_dir).collect()
        ]
    )
    assert np.abs(scaled.mean(axis=0)).max() < 1
    metrics = collect_by_key(
        prediction.classification_metrics(spark, sample_dir), "class_name"
    )
    assert metrics["overall"].correct_count > max(
        metrics[name].true_count for name in SERVING_CLASSES
    )


@pytest.mark.parametrize(
    "job", [prediction.classify_requests, prediction.classify_requests_by_pixels]
)
def test_empty_input_returns_no_responses(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
