"""DuckDB reference queries over the input tables, used by the tests to verify the published summaries."""

from eyescreen.diagnoses import LETTERS, total_column_name
from eyescreen.plans.cohort_sql import (
    PATIENT_DIAGNOSES_BY_AGE,
    PATIENT_DIAGNOSES_BY_SEX,
    PATIENT_TABLE,
)

_DIAGNOSIS_JSON_FIELDS = ", ".join(
    f"'{letter}', {total_column_name(letter)}" for letter in LETTERS
)

STATISTICS_PAGE_RECORDS = f"""
SELECT 'distinct_patients_by_sex' AS summary_name, sex AS group_value,
       json_object('Patient Sex', sex, 'count', count(*))::VARCHAR AS record_json
FROM ({PATIENT_TABLE}) GROUP BY sex
UNION ALL
SELECT 'distinct_diagnosis_by_sex', sex, json_object('Patient Sex', sex, {_DIAGNOSIS_JSON_FIELDS})::VARCHAR
FROM ({PATIENT_DIAGNOSES_BY_SEX})
UNION ALL
SELECT 'distinct_diagnosis_by_age_group', age_group, json_object('Age Group', age_group, {_DIAGNOSIS_JSON_FIELDS})::VARCHAR
FROM ({PATIENT_DIAGNOSES_BY_AGE})
"""
