"""Cohort demographics and diagnosis statistics computed from the exam table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eyescreen.diagnoses import FLAG_COLUMNS
from eyescreen.operators import associations, cohort
from eyescreen.operators.exams import (
    patients,
    explode_diagnoses,
    typed,
    filter_multiple_diagnoses,
)
from eyescreen.operators.ordering import with_row_number
from eyescreen.sources.inputs import read_table


def typed_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exams, cast age and flags to integers, and add the age group and diagnosis count."""
    exams = typed(read_table(spark, data_dir, "exams"))
    return exams.selectExpr(
        "exam_id",
        "patient_id",
        "age",
        "age_group",
        "sex",
        *FLAG_COLUMNS,
        "diagnosis_count",
    )


def patient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's first exam row with their exam count."""
    return patients(typed_exams(spark, data_dir))


def exam_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode exams to long format, with one row per exam and positive diagnosis flag."""
    return explode_diagnoses(
        typed_exams(spark, data_dir), "exam_id", "patient_id", "age", "sex"
    )


def multi_diagnosis_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exam rows with more than one diagnosis."""
    return filter_multiple_diagnoses(typed_exams(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall counts of exam rows, patients, multi-diagnosis rows and each diagnosis."""
    return cohort.overview(typed_exams(spark, data_dir))


def age_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exam rows and patients by age group."""
    return cohort.exam_and_patient_counts(typed_exams(spark, data_dir), "age_group")


def sex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exam rows and patients by raw ``sex`` value, numbered in ascending order with nulls first."""
    counts = cohort.exam_and_patient_counts(typed_exams(spark, data_dir), "sex")
    return with_row_number(counts, "sort_position", "sex")


def patient_diagnoses_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients with each diagnosis by age group."""
    return cohort.flag_totals(patient_table(spark, data_dir), "age_group")


def patient_diagnoses_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients with each diagnosis by sex."""
    return cohort.flag_totals(patient_table(spark, data_dir), "sex")


def exam_diagnoses_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exam rows with each diagnosis by age group."""
    return cohort.flag_totals(typed_exams(spark, data_dir), "age_group")


def mean_age_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age over the exam rows with each diagnosis."""
    return cohort.mean_age_by_diagnosis(typed_exams(spark, data_dir))


def multi_diagnosis_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exam rows with more than one diagnosis by sex and age group."""
    return cohort.multi_diagnosis_demographics(typed_exams(spark, data_dir))


def diagnosis_burden_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of diagnoses per exam row by age group."""
    return cohort.diagnosis_burden(typed_exams(spark, data_dir))


def diagnosis_burden_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the mean diagnosis count differs between age groups using one-way ANOVA."""
    anova = associations.one_way_anova(
        typed_exams(spark, data_dir), "diagnosis_count", "age_group"
    )
    return anova.withColumnRenamed("row_count", "exam_count")


def limited_exams_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview exam counts by age group over the first N rows loaded, for limits from 1,000 to 100,000."""
    return cohort.cumulative_preview(typed_exams(spark, data_dir))


def approx_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients who ever had each diagnosis, by age group and overall, for quick cohort sizing."""
    return cohort.estimated_patient_counts(typed_exams(spark, data_dir))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate age percentiles for each diagnosis."""
    return cohort.age_percentiles(typed_exams(spark, data_dir))


def diagnosis_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of each diagnosis among patients: overall, by sex, by age group and by both."""
    return associations.prevalence(patient_table(spark, data_dir))


def highest_risk_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sex and age group with the highest prevalence of each disease."""
    return associations.highest_risk_group(patient_table(spark, data_dir))


def diagnosis_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patient-level co-occurrence counts and lift for each pair of diagnoses."""
    return associations.cooccurrence(patient_table(spark, data_dir))


def demographic_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of patient age and sex with each diagnosis."""
    return associations.demographic_correlations(patient_table(spark, data_dir))


def demographic_association_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chi-square statistics for the association of each diagnosis with sex and with age group."""
    return associations.chi_square_tests(patient_table(spark, data_dir))
