"""DuckDB reference queries over the input tables, used by the tests to verify the data quality jobs."""

from eyescreen.diagnoses import FLAG_COLUMNS
from eyescreen.plans.cohort_sql import (
    EXAM_DETAILS,
    FLAG_LIST,
    LETTER_LIST,
    parse_integer_sql,
)
from eyescreen.plans.features_sql import CURRENT_FILES
from eyescreen.sources.inputs import SCHEMAS


def _column_profile(name: str, data_type: str) -> str:
    if data_type == "string":
        empty_count = f"count(*) FILTER ({name} = '')"
        max_length = f"max(length({name}))"
        number = (
            parse_integer_sql(name)
            if name in ("patient_age", *FLAG_COLUMNS)
            else "NULL"
        )
    else:
        empty_count = "NULL"
        max_length = "NULL"
        number = name
    return f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count, ({empty_count})::BIGINT AS empty_count,
           {max_length}::INTEGER AS max_length, min({number})::BIGINT AS min_number, max({number})::BIGINT AS max_number
    FROM exams"""


DATASET_PROFILE = " UNION ALL ".join(
    _column_profile(*field.split()) for field in SCHEMAS["exams"].split(", ")
)

_VIOLATION_CONDITIONS = {
    "missing_patient_id": "patient_id IS NULL",
    "bad_age": "age IS NULL OR age NOT BETWEEN 0 AND 120",
    "bad_sex": "sex IS NULL OR sex NOT IN ('Male', 'Female')",
    "bad_eye": "eye IS NULL OR eye NOT IN ('left', 'right')",
    "bad_flag": "len([flag FOR flag IN flags IF flag IN (0, 1)]) < 8",
    "no_diagnosis": "NOT list_contains(flags, 1)",
    "normal_with_disease": "flags[1] = 1 AND list_contains(flags[2:], 1)",
    "bad_label": f"label IS NULL OR label NOT IN ({LETTER_LIST})",
    "label_not_flagged": f"label <> 'N' AND flags[list_position([{LETTER_LIST}], label)] = 0",
}

EXAM_VIOLATIONS = (
    f"WITH details AS MATERIALIZED (SELECT *, [{FLAG_LIST}] AS flags FROM ({EXAM_DETAILS})) "
    + (
        " UNION ALL ".join(
            f"SELECT exam_id, '{violation}' AS violation FROM details WHERE {condition}"
            for violation, condition in _VIOLATION_CONDITIONS.items()
        )
    )
)

PATIENT_CONFLICTS = f"""
SELECT patient_id, count(*) AS exam_count, count(DISTINCT [age]) AS age_variants,
       count(DISTINCT [sex]) AS sex_variants, count(DISTINCT [{FLAG_LIST}]) AS flag_variants
FROM ({EXAM_DETAILS}) WHERE patient_id IS NOT NULL
GROUP BY patient_id HAVING age_variants > 1 OR sex_variants > 1 OR flag_variants > 1
"""

PHOTO_COVERAGE_AUDIT = f"""
SELECT file_name, coalesce(named, 0) AS exam_count, coalesce(file_count, 0) AS file_count, image_id,
       CASE WHEN image_id IS NULL THEN 'missing' WHEN NOT is_readable THEN 'unreadable'
            WHEN named IS NULL THEN 'unused' ELSE 'ok' END AS status
FROM (SELECT file_name, count(*) AS named FROM ({EXAM_DETAILS}) GROUP BY file_name)
FULL JOIN ({CURRENT_FILES}) USING (file_name)
WHERE file_name <> ''
"""
