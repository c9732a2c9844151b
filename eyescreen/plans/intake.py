"""Ingestion jobs for user submissions: form validation, upload storage and submission logging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eyescreen.operators import intake
from eyescreen.runtime import scratch_path, run_concurrently
from eyescreen.sources.inputs import read_table
from eyescreen.sources.submission_log import SubmissionLog
from eyescreen.sources.upload_store import UploadStore


def _read_form_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("submissions", "prediction_requests", "verification_codes")
    ]


def form_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the form validation rules violated by each submission and prediction request."""
    return intake.form_violations(*_read_form_tables(spark, data_dir))


def verified_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each submission as accepted or rejected based only on its verification code."""
    submissions, _, codes = _read_form_tables(spark, data_dir)
    flagged = intake.with_verification(submissions, codes)
    return flagged.select("submission_id", "submitted_at", "is_accepted").distinct()


def upload_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sanitised file name of every submission and request upload, including rejected ones."""
    submissions, requests, _ = _read_form_tables(spark, data_dir)
    uploads = intake.submission_uploads(submissions).unionByName(
        intake.request_uploads(requests)
    )
    return uploads.select("slot", "form_id", "stored_name").distinct()


def upload_store_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert uploads from requests and accepted submissions into the store at ``output`` and return its contents."""
    submissions, requests, codes = _read_form_tables(spark, data_dir)
    store = UploadStore(spark, output or scratch_path(spark, "uploads"))
    accepted_uploads = intake.submission_uploads(intake.verified(submissions, codes))
    store.upsert(accepted_uploads.unionByName(intake.request_uploads(requests)))
    return store.files_with_counts()


def ingest_submissions(
    submissions: DataFrame, codes: DataFrame, log: SubmissionLog, store: UploadStore
) -> None:
    """Idempotently store the photos of submissions with a valid code and log each such submission once.

    Photos are written first so that an interrupted run never leaves a log entry without its files.
    """
    accepted = intake.verified(submissions, codes)
    new_entries, _ = run_concurrently(
        submissions.sparkSession,
        lambda: log.unlogged(intake.log_entries(accepted)),
        lambda: store.upsert(intake.submission_uploads(accepted)),
    )
    log.append(new_entries)


def submission_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest submissions into the log and upload store under ``output`` and return the log."""
    submissions, _, codes = _read_form_tables(spark, data_dir)
    output = output or scratch_path(spark, "intake")
    log = SubmissionLog(spark, f"{output}/log")
    ingest_submissions(submissions, codes, log, UploadStore(spark, f"{output}/uploads"))
    return log.read()
