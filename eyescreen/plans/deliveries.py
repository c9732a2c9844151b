"""Ingest the clinics' CSV deliveries and merge their records into the patient table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eyescreen.diagnoses import FLAG_COLUMNS
from eyescreen.operators.encoding import with_label_index
from eyescreen.operators.exams import PATIENT_ATTRIBUTES, typed
from eyescreen.operators.ordering import nulls_last
from eyescreen.operators.search import null_as_false
from eyescreen.plans.cohort import patient_table
from eyescreen.runtime import materialize, scratch_path, run_concurrently
from eyescreen.sources.exam_csv import (
    parse_exam_files,
    read_exam_csv,
    read_exam_csv_by_heading,
)
from eyescreen.sources.inputs import read_table
from eyescreen.sources.tables import KeyedTable, Table

RECORD_COLUMNS = (
    "patient_id",
    "age",
    "age_group",
    "sex",
    "left_fundus",
    "right_fundus",
    "left_keywords",
    "right_keywords",
    *FLAG_COLUMNS,
    "diagnostic_label",
    "is_malformed",
)
# An id of up to 18 digits always fits in a 64-bit integer.
_VALID_ID_PATTERN = r"\A[0-9]{1,18}\z"


def cast_records(records: DataFrame, *lineage_columns: str) -> DataFrame:
    """Cast age and flags to integers, and select ``lineage_columns`` followed by the record columns."""
    return typed(records).select(*lineage_columns, *RECORD_COLUMNS)


def ingest_exam_csv(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Overwrite the output table with the typed records of all CSV files under ``input_dir``, and read it back."""
    return Table(spark, output).replace(
        cast_records(read_exam_csv(spark, input_dir), "source_file")
    )


def harmonise_exam_csv(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Ingest CSV files like :func:`ingest_exam_csv`, but match columns by header to support differing schemas.

    The diagnosis is encoded as ``label_index`` from its letter code or one-hot vector, whichever the file provides.
    """
    records = with_label_index(typed(read_exam_csv_by_heading(spark, input_dir)))
    columns = [
        name
        for name in RECORD_COLUMNS
        if name not in ("age_group", "diagnostic_label", "is_malformed")
    ]
    return Table(spark, output).replace(
        records.select(F.col("exam_id").try_cast("bigint"), *columns, "label_index")
    )


def delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the files in the ``exam_files`` table into typed records with ``file_id`` and ``exported_at``."""
    files = read_table(spark, data_dir, "exam_files").drop("file_name")
    return cast_records(parse_exam_files(files), "file_id", "exported_at")


def rejection_reason() -> Column:
    """Return the reason a typed record is rejected from the patient merge, or null if it is valid."""
    has_valid_id = null_as_false(F.col("patient_id").rlike(_VALID_ID_PATTERN))
    return F.when(F.col("is_malformed"), "malformed").when(~has_valid_id, "unusable_id")


def set_aside_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines the patient merge rejects, with source file and reason, to send back to the clinics."""
    records = parse_exam_files(read_table(spark, data_dir, "exam_files")).withColumn(
        "reason", rejection_reason()
    )
    return records.filter("reason IS NOT NULL").select(
        "file_id", "file_name", "patient_id", "record_text", "reason"
    )


class PatientRegister:
    """The persisted patient table, updated incrementally from deliveries."""

    def __init__(self, spark: SparkSession, path: str):
        self._patients = KeyedTable(spark, f"{path}/patients", "patient_id")
        self._set_aside = KeyedTable(spark, f"{path}/set_aside", "record_key")

    def start(self, patients: DataFrame) -> None:
        """Overwrite the table with the patients that have a non-null id."""
        self._patients.replace(
            patients.filter("patient_id IS NOT NULL").selectExpr(
                "patient_id",
                *PATIENT_ATTRIBUTES,
                "CAST(NULL AS TIMESTAMP_NTZ) AS exported_at",
                "CAST(NULL AS BIGINT) AS file_id",
                "'kept' AS outcome",
            )
        )

    def merge(self, records: DataFrame) -> None:
        """Upsert typed records. The merge is idempotent and order-independent.

        Each patient's values come from the most recently exported file. Records that are malformed or lack a valid
        id are quarantined; see :meth:`set_aside`.
        """
        validated = materialize(records.withColumn("reason", rejection_reason()))
        run_concurrently(
            records.sparkSession,
            lambda: self._apply(validated.filter("reason IS NULL")),
            lambda: self._put_aside(validated.filter("reason IS NOT NULL")),
        )

    def _put_aside(self, records: DataFrame) -> None:
        self._set_aside.append(
            records.distinct().withColumn(
                "record_key", F.sha2(F.to_json(F.struct("*")), 256)
            )
        )

    def _apply(self, records: DataFrame) -> None:
        """Upsert valid records. Rows within a file are unordered, so keep each patient's first by age, sex, flags."""
        changes = (
            records.groupBy(
                F.col("patient_id").try_cast("bigint").alias("patient_id"),
                "exported_at",
                "file_id",
            )
            .agg(F.min(nulls_last(*PATIENT_ATTRIBUTES)).alias("first"))
            .select(
                "patient_id",
                *(f"first.{name}" for name in PATIENT_ATTRIBUTES),
                "exported_at",
                "file_id",
            )
            .withColumn("outcome", F.lit("inserted"))
        )
        upserts = self._patients.winners(changes, F.struct("exported_at", "file_id"))
        outcome = F.when(
            F.col("replaced.outcome").isin("kept", "updated"), "updated"
        ).otherwise(F.col("outcome"))
        self._patients.append(upserts.withColumn("outcome", outcome).drop("replaced"))

    def read(self) -> DataFrame:
        """Return the patients with their source ``file_id`` and merge ``outcome`` relative to the initial load."""
        return self._patients.read().select(
            "patient_id", *PATIENT_ATTRIBUTES, "file_id", "outcome"
        )

    def set_aside(self) -> DataFrame:
        """Return the distinct quarantined records, each with its rejection ``reason``."""
        return self._set_aside.read().drop("record_key")


def patient_table_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize the patient table from the exams, merge all deliveries into it, and read it back."""
    register = PatientRegister(spark, output or scratch_path(spark, "patients"))
    register.start(patient_table(spark, data_dir))
    register.merge(delivered_records(spark, data_dir))
    return register.read()


def delivery_report(records: DataFrame, file_column: str) -> DataFrame:
    """Count records, malformed records, null ages and distinct patient ids, grouped by ``file_column``."""
    return records.groupBy(file_column).agg(
        F.count("*").alias("record_count"),
        F.count_if("is_malformed").alias("malformed_count"),
        F.count_if(F.col("age").isNull()).alias("null_age_count"),
        F.count_distinct("patient_id").alias("patient_count"),
    )
