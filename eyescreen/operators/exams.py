"""Parse raw exam data into typed rows and aggregate them to patient level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eyescreen.diagnoses import EYES, FLAG_COLUMNS, LETTERS, flag_column_name
from eyescreen.functions.demographics import age_group
from eyescreen.functions.numbers import lenient_flag, lenient_int
from eyescreen.operators.ordering import keep_first, nulls_last

PATIENT_ATTRIBUTES = ("age", "sex", *FLAG_COLUMNS)


def typed(exams: DataFrame) -> DataFrame:
    """Parse age and flags as integers, and add ``sex``, ``age_group`` and ``diagnosis_count``.

    The count sums all eight flags, including normal, and is null if any flag is null. Other columns pass through.
    """
    parsed_cols = {
        "age": lenient_int("patient_age"),
        **{flag: lenient_flag(flag) for flag in FLAG_COLUMNS},
    }
    derived_cols = {
        "age_group": age_group(),
        "sex": F.col("patient_sex"),
        "diagnosis_count": F.expr(
            " + ".join(f"bigint({flag})" for flag in FLAG_COLUMNS)
        ),
    }
    return exams.withColumns(parsed_cols).withColumns(derived_cols)


def examined_eye_column(field: str) -> Column:
    """Select ``left_<field>`` or ``right_<field>`` based on the ``eye`` column, or null if it matches neither."""
    when_clauses = " ".join(f"WHEN '{eye}' THEN {eye}_{field}" for eye in EYES)
    return F.expr(f"CASE eye {when_clauses} END")


def with_examined_eye(exams: DataFrame) -> DataFrame:
    """Add the photo name (``file_name``) and findings (``keywords``) for each row's examined eye."""
    return exams.withColumns(
        {
            "file_name": examined_eye_column("fundus"),
            "keywords": examined_eye_column("keywords"),
        }
    )


def has_diagnosis(letter: str) -> Column:
    """Return a null-safe check that a typed row's diagnosis flag equals 1."""
    return F.col(flag_column_name(letter)).eqNullSafe(1)


def has_multiple_diagnoses() -> Column:
    return F.col("diagnosis_count") > 1


def filter_multiple_diagnoses(exams: DataFrame) -> DataFrame:
    """Return the typed rows with more than one diagnosis.

    Uses a generator to block predicate pushdown: Spark would push a plain filter below the type conversions and parse
    every flag twice.
    """
    return exams.withColumn(
        "_kept", F.explode(F.when(has_multiple_diagnoses(), F.lit([True])))
    ).drop("_kept")


def explode_diagnoses(exams: DataFrame, *columns: str) -> DataFrame:
    """Explode each typed row into one row per ``diagnosis`` whose flag equals 1, keeping ``columns``."""
    diagnoses_sql = ", ".join(
        f"if({flag_column_name(letter)} = 1, '{letter}', NULL)" for letter in LETTERS
    )
    return exams.selectExpr(
        f"explode(array({diagnoses_sql})) AS diagnosis", *columns
    ).filter("diagnosis IS NOT NULL")


def patients(exams: DataFrame) -> DataFrame:
    """Deduplicate typed exams by patient, keeping the row with the lowest ``exam_id`` and adding ``exam_count``.

    Null patient ids are grouped as one patient. Exam ids are unique, so the per-column ``min_by`` values all come from
    the same row, and Spark can prune unused columns. Partial aggregation before the shuffle avoids skew, even if one
    patient has a third of all rows.
    """
    attribute_aggs = [
        F.expr(f"min_by({name}, exam_id) AS {name}") for name in PATIENT_ATTRIBUTES
    ]
    patients_df = exams.groupBy("patient_id").agg(
        F.min("exam_id").alias("exam_id"),
        *attribute_aggs,
        F.count("*").alias("exam_count"),
    )
    return patients_df.select(
        "patient_id",
        "exam_id",
        "age",
        age_group().alias("age_group"),
        "sex",
        *FLAG_COLUMNS,
        "exam_count",
    )


def deduplicate_patient_records(records: DataFrame) -> DataFrame:
    """Deduplicate typed CSV records to one row per patient.

    These records have no load order, so the first by age, sex and flags is kept to make the result deterministic.
    """
    deduped_df = keep_first(
        records.select("patient_id", *PATIENT_ATTRIBUTES),
        "patient_id",
        nulls_last(*PATIENT_ATTRIBUTES),
    )
    return deduped_df.withColumn("age_group", age_group())
