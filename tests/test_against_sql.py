"""Compare every job that can be expressed in SQL with its reference query."""

import importlib

import pytest

from eyescreen.plans import (
    cohort,
    deliveries,
    features,
    intake,
    publishing,
    quality,
    risk,
    search,
    text,
)
from tests.helpers import assert_matches_sql

JOBS = [
    cohort.typed_exams,
    cohort.patient_table,
    cohort.exam_diagnoses,
    cohort.multi_diagnosis_exams,
    cohort.dataset_overview,
    cohort.age_group_counts,
    cohort.patient_diagnoses_by_age,
    cohort.patient_diagnoses_by_sex,
    cohort.exam_diagnoses_by_age,
    cohort.mean_age_by_diagnosis,
    cohort.diagnosis_burden_by_age,
    cohort.diagnosis_burden_anova,
    cohort.limited_exams_by_age,
    cohort.diagnosis_prevalence,
    cohort.highest_risk_group,
    cohort.diagnosis_cooccurrence,
    cohort.demographic_correlations,
    cohort.demographic_association_tests,
    features.encode_demographics,
    features.encode_labels,
    features.labelled_photos,
    intake.upload_names,
    deliveries.delivered_records,
    deliveries.set_aside_records,
    publishing.statistics_page_records,
    quality.dataset_profile,
    quality.exam_violations,
    quality.patient_conflicts,
    quality.photo_coverage_audit,
    search.keyword_boolean_search,
    text.keyword_phrase_counts,
]
SIZE_ADAPTIVE_JOBS = [
    cohort.sex_counts,
    cohort.multi_diagnosis_demographics,
    deliveries.patient_table_merge,
    features.case_table_merge,
    intake.form_violations,
    intake.verified_submissions,
    intake.upload_store_upsert,
    intake.submission_intake,
    risk.risk_model_features,
    risk.age_roc_auc,
    search.cohort_search,
    text.keyword_tfidf,
    text.text_vectors,
]


def get_job_sql(job):
    return getattr(
        importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper()
    )


@pytest.mark.parametrize("job", JOBS + SIZE_ADAPTIVE_JOBS)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), get_job_sql(job), data_dir)


@pytest.mark.parametrize("job", SIZE_ADAPTIVE_JOBS)
def test_job_matches_reference_sql_on_large_data_path(
    spark, awkward_dir, no_broadcast, many_partitions, job
):
    assert_matches_sql(job(spark, awkward_dir), get_job_sql(job), awkward_dir)
