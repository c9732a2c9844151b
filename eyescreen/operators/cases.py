"""Training cases built from labelled archive photos and user submissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eyescreen.functions.labels import diagnosis_letter
from eyescreen.functions.numbers import lenient_int
from eyescreen.functions.text import has_token
from eyescreen.operators.exams import with_examined_eye
from eyescreen.operators.intake import submitted_eyes
from eyescreen.operators.joins import prefilter_by_keys
from eyescreen.operators.ordering import keep_first
from eyescreen.operators.photos import (
    OK,
    Measure,
    inspect_photos,
    extract_selected_photo_features,
    extract_photo_features,
)
from eyescreen.runtime import materialize

# Hold out every fifth patient for evaluation. Splitting by patient keeps both eyes in the same split.
HOLD_OUT_EVERY = 5


def latest_files(archive: DataFrame, *columns: str) -> DataFrame:
    """Return the ``file_count`` per ``file_name``, with the last modified file's ``image_id`` and ``columns``."""
    latest = F.max(F.struct("modified_at", "image_id", *columns)).alias("latest")
    grouped_df = archive.groupBy("file_name").agg(
        F.count("*").alias("file_count"), latest
    )
    return grouped_df.select(
        "file_name",
        "file_count",
        *(f"latest.{name}" for name in ("image_id", *columns)),
    )


def latest_files_with_readability(archive: DataFrame) -> DataFrame:
    """Return :func:`latest_files` with an ``is_readable`` flag. Files are validated before the shuffle on file name."""
    inspected_df = inspect_photos(
        archive.select("image_id", "file_name", "modified_at", "file_bytes")
    )
    return latest_files(
        inspected_df.withColumn("is_readable", F.col("status") == OK), "is_readable"
    )


def labelled_eyes(exams: DataFrame, files: DataFrame) -> DataFrame:
    """Join each of the latest ``files`` to the first matching raw exam row with a patient id and a valid label.

    Exam rows are prefiltered by file name before the shuffle.
    """
    files = materialize(files)
    candidates = (
        with_examined_eye(exams)
        .withColumn("label", diagnosis_letter())
        .select(
            "file_name",
            "exam_id",
            "patient_id",
            "eye",
            "patient_age",
            "patient_sex",
            "keywords",
            "label",
        )
        .dropna(subset=["file_name", "patient_id", "label"])
    )
    return (
        keep_first(
            prefilter_by_keys(candidates, files, "file_name"), "file_name", "exam_id"
        )
        .join(files, "file_name")
        .select(
            "file_name",
            "exam_id",
            "patient_id",
            "image_id",
            "eye",
            lenient_int("patient_age").alias("age"),
            F.col("patient_sex").alias("sex"),
            "keywords",
            "label",
            (F.col("patient_id") % HOLD_OUT_EVERY == 0).alias("held_out"),
        )
    )


def labelled_photos(exams: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the labelled eyes whose latest photo is readable. A corrupt file never falls back to an older version."""
    return labelled_eyes(
        exams, latest_files_with_readability(archive).filter("is_readable")
    )


def measure_labelled_photos(
    exams: DataFrame, archive: DataFrame, *measures: Measure
) -> DataFrame:
    """Return :func:`labelled_photos` with the features defined by ``measures``, decoding each photo only once."""
    return extract_selected_photo_features(
        archive, labelled_eyes(exams, latest_files(archive)), *measures
    )


def archive_cases(labelled_df: DataFrame) -> DataFrame:
    """Map labelled photos to the case table schema."""
    return labelled_df.selectExpr(
        "file_name",
        "'archive' AS origin",
        "exam_id AS source_id",
        "eye",
        "age",
        "keywords AS diagnosis_text",
        "CAST(NULL AS TIMESTAMP_NTZ) AS submitted_at",
    )


def submitted_cases(
    accepted_df: DataFrame, *measures: Measure, keep_files: bool = False
) -> DataFrame:
    """Build a case row for each eye in the accepted submissions that has a file name, diagnosis and readable photo.

    File names may repeat; deduplicate using :func:`case_version`. Set ``keep_files`` to retain ``file_bytes``, so that
    feature extraction can be deferred until after deduplication.
    """
    eyes = submitted_eyes(accepted_df).filter(
        F.col("stored_name").isNotNull() & has_token("diagnosis_text")
    )
    cases = eyes.select(
        F.col("stored_name").alias("file_name"),
        F.lit("submission").alias("origin"),
        F.col("submission_id").alias("source_id"),
        "eye",
        lenient_int("patient_age").alias("age"),
        "diagnosis_text",
        "submitted_at",
        "file_bytes",
    )
    if keep_files:
        cases = cases.withColumn("_file", F.col("file_bytes"))
    return extract_photo_features(cases, *measures).withColumnRenamed(
        "_file", "file_bytes"
    )


def case_version() -> Column:
    """Return the ordering key for deduplicating cases by file name, keeping the latest submission.

    Archive cases have a null timestamp, so any submission takes precedence over them.
    """
    return F.struct("submitted_at", "source_id")
