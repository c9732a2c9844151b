"""Streaming inference for prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eyescreen.operators.inference import RequestClassifier, confidence
from eyescreen.plans.photos import saved_models
from eyescreen.runtime import materialize, scratch_path
from eyescreen.sources.inputs import read_table, stream_table
from eyescreen.sources.tables import KeyedTable
from eyescreen.streaming.running import start


def start_request_predictions(
    requests: DataFrame,
    classifier: RequestClassifier,
    predictions: KeyedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that writes one prediction per request to a table keyed by ``request_id``.

    Photos are scored in their input partitions. The upsert then drops duplicate and replayed requests by key.
    """

    def score_batch(batch_df: DataFrame, _: int) -> None:
        columns = [
            "request_id",
            "requested_at",
            "status",
            "model_name",
            "class_name",
            confidence(),
        ]
        predictions.upsert(
            materialize(classifier.answer(batch_df).select(columns)),
            version=F.col("request_id"),
        )

    return start(
        requests.sparkSession,
        requests.writeStream.foreachBatch(score_batch),
        checkpoint,
        every,
    )


def classify_requests_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score the request stream, write the predictions to a table under ``output`` and return them."""
    output = output or scratch_path(spark, "answers")
    requests = stream_table(spark, data_dir, "prediction_requests")
    predictions = KeyedTable(spark, f"{output}/answers", "request_id")
    classifier = RequestClassifier(
        saved_models(spark, data_dir), read_table(spark, data_dir, "word_vectors")
    )
    start_request_predictions(
        requests, classifier, predictions, f"{output}/checkpoint", every
    ).awaitTermination()
    return predictions.read()
