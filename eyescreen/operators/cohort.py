"""Descriptive statistics for typed exam rows and patients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eyescreen.diagnoses import FLAG_COLUMNS, LETTERS, TOTAL_COLUMNS, flag_column_name
from eyescreen.functions.numbers import rounded_mean
from eyescreen.operators.exams import (
    has_multiple_diagnoses,
    patients,
    explode_diagnoses,
)
from eyescreen.operators.ordering import take_lowest_by_id, with_row_number
from eyescreen.operators.reports import fill_missing_groups

# Row limits for the cumulative preview.
PREVIEW_SIZES = (1_000, 10_000, 50_000, 100_000)
AGE_PERCENTILES = (5, 25, 50, 75, 95)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# Approximate percentiles have a relative rank error of at most 1/1000.
_PERCENTILE_ACCURACY = 1_000


def _flag_sums() -> list[Column]:
    return [
        F.expr(f"sum({flag}) AS {total}")
        for flag, total in zip(FLAG_COLUMNS, TOTAL_COLUMNS, strict=True)
    ]


def flag_totals(df: DataFrame, *keys: str, count_as: str | None = None) -> DataFrame:
    """Sum each diagnosis flag per group of exam rows or patients. The sum is null if a group has no non-null values.

    If ``count_as`` is given, add the group's row count under that name.
    """
    count_exprs = [F.count("*").alias(count_as)] if count_as else []
    return df.groupBy(*keys).agg(*count_exprs, *_flag_sums())


def flag_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Compute ``row_count``, ``positives`` (flag = 1) and ``negatives`` (flag = 0) per group and ``diagnosis``.

    Aggregates before unpivoting the eight diagnoses, so only the aggregated rows fan out.
    """
    counts = [
        F.expr(f"count_if({flag} <=> {value}) AS {flag}_{value}")
        for flag in FLAG_COLUMNS
        for value in (0, 1)
    ]
    stack_args = ", ".join(
        f"'{letter}', {flag_column_name(letter)}_1, {flag_column_name(letter)}_0"
        for letter in LETTERS
    )
    unpivot_sql = (
        f"stack({len(LETTERS)}, {stack_args}) AS (diagnosis, positives, negatives)"
    )
    return (
        df.groupBy(*keys)
        .agg(F.expr("count(*) AS row_count"), *counts)
        .selectExpr(*keys, "row_count", unpivot_sql)
    )


def overview(exams: DataFrame) -> DataFrame:
    """Return one row with the counts of exams, patients and multi-diagnosis exams, and the sum of each flag."""
    patient_count = exams.select("patient_id").distinct().select(F.count("*")).scalar()
    totals = exams.agg(
        F.count("*").alias("exam_count"),
        F.count_if(has_multiple_diagnoses()).alias("multi_diagnosis_count"),
        *_flag_sums(),
    )
    return totals.select(
        "exam_count",
        patient_count.alias("patient_count"),
        "multi_diagnosis_count",
        *TOTAL_COLUMNS,
    )


def exam_and_patient_counts(exams: DataFrame, key: str) -> DataFrame:
    """Count exam rows and patients per ``sex`` or ``age_group``. Patients are grouped by their first row only."""
    union_df = exams.select(key, F.lit(False).alias("is_patient")).unionByName(
        patients(exams).select(key, F.lit(True).alias("is_patient"))
    )
    return union_df.groupBy(key).agg(
        F.count_if(~F.col("is_patient")).alias("exam_count"),
        F.count_if("is_patient").alias("patient_count"),
    )


def mean_age_by_diagnosis(exams: DataFrame) -> DataFrame:
    """Compute the exam count and mean age, rounded to whole years, for each diagnosis."""
    means = (
        explode_diagnoses(exams, "age")
        .groupBy("diagnosis")
        .agg(
            F.count("*").alias("exam_count"),
            rounded_mean(F.col("age")).alias("mean_age"),
        )
    )
    return fill_missing_groups(means, ["exam_count"], diagnosis=LETTERS)


def multi_diagnosis_demographics(exams: DataFrame) -> DataFrame:
    """Count multi-diagnosis exam rows per sex and age group, numbering the results by age group and then sex."""
    counts = exams.groupBy("sex", "age_group").agg(
        F.count_if(has_multiple_diagnoses()).alias("exam_count")
    )
    return with_row_number(
        counts.filter("exam_count > 0"), "sort_position", "age_group", "sex"
    )


def diagnosis_burden(exams: DataFrame, key: str = "age_group") -> DataFrame:
    """Compute each group's mean diagnoses per exam row, to two decimals, and its count of rows with a patient id."""
    return exams.groupBy(key).agg(
        rounded_mean(F.col("diagnosis_count"), 2).alias("mean_count"),
        F.count("patient_id").alias("exam_count"),
    )


def cumulative_preview(
    exams: DataFrame, sizes: Sequence[int] = PREVIEW_SIZES
) -> DataFrame:
    """Count rows with a patient id per age group in the first ``row_limit`` rows loaded, for each of ``sizes``."""
    preview_df = take_lowest_by_id(
        exams.select("exam_id", "patient_id", "age_group"), "exam_id", max(sizes)
    )
    when_clauses = " ".join(
        f"WHEN position <= {size} THEN {size}" for size in sorted(sizes)
    )
    return (
        # This window is unpartitioned, but its input is bounded by the largest preview size.
        preview_df.selectExpr("*", "row_number() OVER (ORDER BY exam_id) AS position")
        .groupBy(F.expr(f"CASE {when_clauses} END AS smallest_limit"), "age_group")
        .agg(F.expr("count(patient_id) AS added"))
        .selectExpr("*", f"explode(array({', '.join(map(str, sizes))})) AS row_limit")
        .filter("smallest_limit <= row_limit")
        .groupBy("row_limit", "age_group")
        .agg(F.expr("sum(added) AS exam_count"))
    )


def estimated_patient_counts(exams: DataFrame) -> DataFrame:
    """Compute exam counts and approximate distinct patient counts per diagnosis, for each age group and for ``all``.

    The overall estimate merges the age groups' HyperLogLog sketches, so patient ids are never shuffled.
    """
    sketches = (
        explode_diagnoses(
            exams.filter("patient_id IS NOT NULL"), "age_group", "patient_id"
        )
        .groupBy("diagnosis", "age_group")
        .agg(
            F.count("*").alias("exam_count"),
            F.hll_sketch_agg("patient_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        sketches.withColumn("age_group", F.explode(F.array("age_group", F.lit("all"))))
        .groupBy("diagnosis", "age_group")
        .agg(
            F.sum("exam_count").alias("exam_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patient_estimate"),
        )
    )


def age_percentiles(
    exams: DataFrame, percentiles: Sequence[int] = AGE_PERCENTILES
) -> DataFrame:
    """Compute approximate age percentiles over the exam rows for each diagnosis."""
    ages = F.percentile_approx(
        "age", [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    per_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "ages")
    ).alias("percentile_no", "age")
    return (
        explode_diagnoses(exams, "age")
        .groupBy("diagnosis")
        .agg(F.count("age").alias("exam_count"), ages.alias("ages"))
        .select("diagnosis", "exam_count", per_percentile)
        .select("diagnosis", "percentile_no", "exam_count", "age")
    )
