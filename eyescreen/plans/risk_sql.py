"""DuckDB reference queries, used by the tests to verify the risk job outputs that can be computed exactly."""

from eyescreen.plans.cohort_sql import WITH_COHORT

RISK_MODEL_FEATURES = f"""{WITH_COHORT},
sexes AS (
    SELECT sex, row_number() OVER (ORDER BY count(*) DESC, sex) - 1 AS position
    FROM typed WHERE sex IS NOT NULL GROUP BY sex
), indexed AS (
    SELECT exam_id, age, sex, coalesce(position, (SELECT count(*) FROM sexes))::INTEGER AS sex_index
    FROM typed LEFT JOIN sexes USING (sex) WHERE age IS NOT NULL
)
SELECT *, [age, sex_index]::DOUBLE[] AS features FROM indexed
"""

AGE_ROC_AUC = f"""{WITH_COHORT},
ages AS (
    SELECT diagnosis, age, count(*) FILTER (flag = 1) AS ones, count(*) FILTER (flag = 0) AS zeros
    FROM exam_flags WHERE age IS NOT NULL GROUP BY diagnosis, age
), pairs AS (
    SELECT diagnosis,
           sum(a.ones * b.zeros * (sign(a.age::BIGINT - b.age) + 1)) / nullif(2 * sum(a.ones * b.zeros), 0) AS auc
    FROM ages a JOIN ages b USING (diagnosis) GROUP BY diagnosis
)
SELECT diagnosis, coalesce(sum(ones), 0)::BIGINT AS positive_count, coalesce(sum(zeros), 0)::BIGINT AS negative_count,
       any_value(auc) AS auc
FROM diagnoses LEFT JOIN ages USING (diagnosis) LEFT JOIN pairs USING (diagnosis)
GROUP BY diagnosis
"""
