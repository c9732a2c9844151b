"""Streaming ingestion and volume monitoring of donated case submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eyescreen.operators.intake import hourly_volume
from eyescreen.plans.intake import ingest_submissions
from eyescreen.runtime import scratch_path
from eyescreen.sources.inputs import read_table, stream_table
from eyescreen.sources.submission_log import SubmissionLog
from eyescreen.sources.tables import KeyedTable
from eyescreen.sources.upload_store import UploadStore
from eyescreen.streaming.running import start


def start_submission_intake(
    submissions: DataFrame,
    codes: DataFrame,
    log: SubmissionLog,
    store: UploadStore,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run batch ingestion on each micro-batch. The log deduplicates by ID, so duplicates and replays are no-ops."""
    writer = submissions.writeStream.foreachBatch(
        lambda batch_df, _: ingest_submissions(batch_df, codes, log, store)
    )
    return start(submissions.sparkSession, writer, checkpoint, every)


def submission_intake_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream submissions into the log and upload store under ``output`` and return the log."""
    output = output or scratch_path(spark, "intake")
    submissions = stream_table(spark, data_dir, "submissions")
    codes = read_table(spark, data_dir, "verification_codes")
    log = SubmissionLog(spark, f"{output}/log")
    store = UploadStore(spark, f"{output}/uploads")
    start_submission_intake(
        submissions, codes, log, store, f"{output}/checkpoint", every
    ).awaitTermination()
    return log.read()


def start_submission_volume(
    submissions: DataFrame,
    codes: DataFrame,
    volume_table: KeyedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts submission counts by ``hour_start``. Late rows update the counts for their hour."""
    hourly_updates = hourly_volume(submissions, codes).writeStream.outputMode("update")
    # A year has under 9,000 hours, so use one partition to avoid writing a tiny file per state partition.
    writer = hourly_updates.foreachBatch(
        lambda batch_df, _: volume_table.append(batch_df.repartition(1))
    )
    return start(submissions.sparkSession, writer, checkpoint, every)


def submission_volume_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate the submission stream and return hourly counts of accepted, rejected and incomplete submissions."""
    output = output or scratch_path(spark, "volume")
    submissions = stream_table(spark, data_dir, "submissions")
    codes = read_table(spark, data_dir, "verification_codes")
    volume_table = KeyedTable(spark, f"{output}/hours", "hour_start")
    start_submission_volume(
        submissions, codes, volume_table, f"{output}/checkpoint", every
    ).awaitTermination()
    return volume_table.read()
