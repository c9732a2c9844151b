"""DuckDB reference queries that the tests use to verify each stream's output once all input is processed."""

from eyescreen.plans.cohort_sql import FLAG_SUMS, PATIENT_TABLE
from eyescreen.plans.intake_sql import IS_ACCEPTED

HOURLY_SUBMISSION_VOLUME = f"""
SELECT date_trunc('hour', submitted_at) AS hour_start, count(*) FILTER (is_accepted) AS accepted_count,
       count(*) FILTER (NOT is_accepted) AS rejected_count,
       count(*) FILTER (
           is_accepted AND (patient_age <> '' AND left_upload_name <> '' AND right_upload_name <> '') IS NOT TRUE
       ) AS incomplete_count
FROM (SELECT DISTINCT *, {IS_ACCEPTED} AS is_accepted FROM submissions)
GROUP BY hour_start
"""

COHORT_SUMMARY = f"SELECT age_group, count(*) AS patient_count, {FLAG_SUMS} FROM ({PATIENT_TABLE}) GROUP BY age_group"
