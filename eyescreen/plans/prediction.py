"""Inference on photos and prediction requests with the deployed models, and evaluation against exam labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eyescreen.diagnoses import SERVING_CLASSES
from eyescreen.functions.labels import serving_class
from eyescreen.models.features import PixelFeatures
from eyescreen.models.serving import IMAGE, PIXEL, ServingModels
from eyescreen.operators import inference, metrics
from eyescreen.operators.cases import measure_labelled_photos
from eyescreen.operators.intake import request_uploads
from eyescreen.plans.photos import saved_models
from eyescreen.runtime import scratch_path, run_concurrently
from eyescreen.sources.inputs import read_table
from eyescreen.sources.photo_folder import (
    decode_uploads,
    read_image_folder,
    read_png_folder,
)
from eyescreen.sources.tables import Table
from eyescreen.sources.upload_store import UploadStore

_PREDICTION_COLUMNS = ("class_index", "class_name", "probabilities")


def classify_folder(
    spark: SparkSession,
    folder: str,
    models: ServingModels,
    output: str,
    *,
    png_only: bool = False,
) -> DataFrame:
    """Classify every photo under a folder, overwrite the predictions table and return its contents.

    Unreadable files are flagged in ``status``. Set ``png_only`` to read an all-PNG folder several times faster.
    """
    photos = (
        read_png_folder(spark, folder) if png_only else read_image_folder(spark, folder)
    )
    predictions = inference.classify_photos(
        photos, models.features, models.classifiers[IMAGE]
    )
    return Table(spark, output).replace(
        predictions.select("path", "status", *_PREDICTION_COLUMNS)
    )


def classify_uploads(
    uploads: DataFrame, id_column: str, models: ServingModels, output: str
) -> DataFrame:
    """Classify the JPEG or other photos in a ``file_bytes`` column, like :func:`classify_folder`.

    ``id_column`` must be a unique key. All columns except ``file_bytes`` are passed through.
    """
    photos = decode_uploads(uploads, id_column)
    predictions = inference.classify_photos(
        photos, models.features, models.classifiers[IMAGE]
    )
    predictions = predictions.select(id_column, "status", *_PREDICTION_COLUMNS)
    enriched = uploads.drop("file_bytes").hint("merge").join(predictions, id_column)
    return Table(uploads.sparkSession, output).replace(enriched)


def classify_camera_photos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify every JPEG original in the camera table. Unreadable files are flagged in ``status``."""
    photos = read_table(spark, data_dir, "camera_photos")
    models = saved_models(spark, data_dir)
    return classify_uploads(
        photos, "photo_id", models, output or scratch_path(spark, "camera-predictions")
    )


def classify_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every photo in the archive table. Unreadable files are flagged in ``status``."""
    models = saved_models(spark, data_dir)
    photos = read_table(spark, data_dir, "fundus_images").select(
        "image_id", "file_name", "file_bytes"
    )
    predictions = inference.classify_photos(
        photos, models.features, models.classifiers[IMAGE]
    )
    return predictions.select("image_id", "file_name", "status", *_PREDICTION_COLUMNS)


def serve_requests(
    requests: DataFrame,
    models: ServingModels,
    word_vectors: DataFrame,
    store: UploadStore,
    *,
    any_format: bool = False,
) -> DataFrame:
    """Store and classify each request's upload, using the image-and-text model only if the request has usable text.

    With ``any_format``, uploads are decoded by Spark's image source, which is slower but also reads JPEG, BMP and GIF.
    """

    def predict() -> DataFrame:
        classifier = inference.RequestClassifier(models, word_vectors)
        return (
            classifier.answer_with_decoder(requests, decode_uploads)
            if any_format
            else classifier.answer(requests)
        )

    predictions, _ = run_concurrently(
        requests.sparkSession, predict, lambda: store.upsert(request_uploads(requests))
    )
    return predictions.select(
        "request_id", "stored_name", "status", "model_name", *_PREDICTION_COLUMNS
    )


def classify_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify all prediction requests and upsert their uploads into the store at ``output``."""
    return serve_requests(
        read_table(spark, data_dir, "prediction_requests"),
        saved_models(spark, data_dir),
        read_table(spark, data_dir, "word_vectors"),
        UploadStore(spark, output or scratch_path(spark, "uploads")),
    )


def classify_requests_by_pixels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every request's upload and run the pixel classifier on requests without a diagnosis."""
    requests = read_table(spark, data_dir, "prediction_requests")
    UploadStore(spark, output or scratch_path(spark, "uploads")).upsert(
        request_uploads(requests)
    )
    classifier = saved_models(spark, data_dir).classifiers[PIXEL]
    results = inference.answer_undiagnosed_requests(
        requests, classifier, PixelFeatures()
    )
    return results.select(
        "request_id",
        "stored_name",
        "status",
        "class_index",
        "class_name",
        inference.confidence(),
    )


def _labelled_predictions(
    spark: SparkSession, data_dir: str, models: ServingModels
) -> DataFrame:
    exams = read_table(spark, data_dir, "exams")
    archive = read_table(spark, data_dir, "fundus_images")
    scored = measure_labelled_photos(
        exams,
        archive,
        inference.probabilities(models.features, models.classifiers[IMAGE]),
    )
    return inference.with_class(
        scored, models.classifiers[IMAGE].class_names
    ).withColumn("truth", serving_class())


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed image classifier's accuracy, precision, recall and F1 against the exam labels."""
    predictions = _labelled_predictions(spark, data_dir, saved_models(spark, data_dir))
    return metrics.class_metrics(predictions, "truth", "class_name", SERVING_CLASSES)


def classifier_class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed image classifier's one-vs-rest ROC AUC for each class."""
    models = saved_models(spark, data_dir)
    predictions = _labelled_predictions(spark, data_dir, models)
    return metrics.one_vs_rest_auc(
        predictions, "truth", "probabilities", models.classifiers[IMAGE].class_names
    )
