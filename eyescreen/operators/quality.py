"""Profiling and data quality checks for the exam table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eyescreen.diagnoses import DISEASES, EYES, FLAG_COLUMNS, NORMAL, flag_column_name
from eyescreen.functions.demographics import SEXES, is_plausible_age
from eyescreen.functions.labels import diagnosis_letter
from eyescreen.functions.numbers import lenient_int
from eyescreen.operators.exams import PATIENT_ATTRIBUTES, has_diagnosis
from eyescreen.operators.reports import fill_missing_groups
from eyescreen.operators.search import null_as_false, match_conditions


def profile_columns(df: DataFrame, numbers_as_text: Collection[str] = ()) -> DataFrame:
    """Profile a table of strings and integers, returning exact counts, maximum length and numeric range per column.

    For string columns in ``numbers_as_text``, the range covers the values that parse as integers. A single scan
    first counts the distinct values of all columns, so each distinct value is evaluated only once.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    stack_args = ", ".join(
        (
            f"{i}, `{name}`, bigint(NULL)"
            if name in string_columns
            else f"{i}, string(NULL), bigint(`{name}`)"
        )
        for i, name in enumerate(df.columns)
    )
    value_counts = (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (position, text, number)"
        )
        .groupBy("position", "text", "number")
        .agg(F.count("*").alias("times"))
        .withColumn("column_name", F.get(F.lit(df.columns), "position"))
    )
    is_null = F.col("text").isNull() & F.col("number").isNull()
    numeric_value = F.coalesce(
        "number",
        F.when(F.col("column_name").isin(*numbers_as_text), lenient_int("text")),
    )
    column_stats = value_counts.groupBy("column_name").agg(
        F.sum("times").alias("row_count"),
        F.sum(F.when(is_null, F.col("times"))).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.sum(F.when(F.col("text") == "", F.col("times"))).alias("empty_count"),
        F.max(F.length("text")).alias("max_length"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
    )
    count_columns = ["row_count", "null_count", "distinct_count", "empty_count"]
    profile = fill_missing_groups(column_stats, count_columns, column_name=df.columns)
    return profile.withColumn(
        "empty_count",
        F.when(F.col("column_name").isin(*string_columns), F.col("empty_count")),
    )


def exam_violations(exams: DataFrame) -> DataFrame:
    """Validate typed exam rows, returning one row per exam and violated rule."""
    label = F.col("label")
    has_disease = F.expr(
        " OR ".join(f"{flag_column_name(code)} <=> 1" for code in DISEASES)
    )
    label_flag = F.expr(
        "CASE label "
        + " ".join(f"WHEN '{code}' THEN {flag_column_name(code)}" for code in DISEASES)
        + " END"
    )
    rules = {
        "missing_patient_id": F.col("patient_id").isNull(),
        "bad_age": ~null_as_false(is_plausible_age()),
        "bad_sex": ~null_as_false(F.col("sex").isin(*SEXES)),
        "bad_eye": ~null_as_false(F.col("eye").isin(*EYES)),
        "bad_flag": ~null_as_false(
            F.expr(" AND ".join(f"{flag} IN (0, 1)" for flag in FLAG_COLUMNS))
        ),
        "no_diagnosis": ~has_diagnosis(NORMAL) & ~has_disease,
        "normal_with_disease": has_diagnosis(NORMAL) & has_disease,
        "bad_label": label.isNull(),
        "label_not_flagged": label_flag == 0,
    }
    return match_conditions(
        exams.withColumn("label", diagnosis_letter()), rules, "violation"
    ).select("exam_id", "violation")


def patient_conflicts(exams: DataFrame) -> DataFrame:
    """Return the patients whose typed rows conflict on age, sex or flags, with the distinct count of each.

    Null counts as a distinct value. Counts are computed by aggregation, so a patient's rows are never collected.
    """
    columns_by_metric = {
        "age_variants": ["age"],
        "sex_variants": ["sex"],
        "flag_variants": FLAG_COLUMNS,
    }
    return (
        exams.filter("patient_id IS NOT NULL")
        .groupBy("patient_id", *PATIENT_ATTRIBUTES)
        .agg(F.count("*").alias("times"))
        .groupBy("patient_id")
        .agg(
            F.sum("times").alias("exam_count"),
            *(
                F.count_distinct(F.struct(*columns)).alias(name)
                for name, columns in columns_by_metric.items()
            ),
        )
        .filter(F.greatest(*columns_by_metric) > 1)
    )


def photo_coverage(exams: DataFrame, current_files: DataFrame) -> DataFrame:
    """Reconcile the file names referenced by exams with the archive's current file for each name.

    The status is the first of ``missing``, ``unreadable``, ``unused`` and ``ok`` that applies.
    """
    exam_counts = exams.groupBy("file_name").agg(F.count("*").alias("exam_count"))
    status = (
        F.when(F.col("image_id").isNull(), "missing")
        .when(~F.col("is_readable"), "unreadable")
        .when(F.col("exam_count").isNull(), "unused")
        .otherwise("ok")
    )
    return (
        exam_counts.join(current_files, "file_name", "full")
        .filter("file_name <> ''")
        .select(
            "file_name", "exam_count", "file_count", "image_id", status.alias("status")
        )
        .fillna(0, subset=["exam_count", "file_count"])
    )
