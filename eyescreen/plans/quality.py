"""Data quality jobs: exam table profiling, rule validation and photo coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eyescreen.diagnoses import FLAG_COLUMNS
from eyescreen.operators import quality
from eyescreen.operators.cases import latest_files_with_readability
from eyescreen.operators.exams import typed, with_examined_eye
from eyescreen.sources.inputs import read_table


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and distinct counts and value ranges for every column of the exam table."""
    return quality.profile_columns(
        read_table(spark, data_dir, "exams"),
        numbers_as_text=["patient_age", *FLAG_COLUMNS],
    )


def exam_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation rules violated by each exam row."""
    return quality.exam_violations(typed(read_table(spark, data_dir, "exams")))


def patient_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with conflicting exam rows, where deduplicating by patient would lose information."""
    return quality.patient_conflicts(typed(read_table(spark, data_dir, "exams")))


def photo_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each photo file name in the exams or the archive as missing, unreadable, unused or ok."""
    latest_photos = latest_files_with_readability(
        read_table(spark, data_dir, "fundus_images")
    )
    return quality.photo_coverage(
        with_examined_eye(read_table(spark, data_dir, "exams")), latest_photos
    )
