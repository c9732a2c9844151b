"""DuckDB reference queries over the input tables, used by tests to verify the delivery jobs."""

from eyescreen.operators.exams import PATIENT_ATTRIBUTES
from eyescreen.plans.cohort_sql import (
    AGE_GROUP,
    FLAG_LIST,
    PATIENT_TABLE,
    TYPED_FLAGS,
    parse_integer_sql,
)
from eyescreen.sources.exam_csv import FIELDS

FACT_ORDER = ", ".join(f"{name} NULLS LAST" for name in PATIENT_ATTRIBUTES)

_QUOTED_OR_PLAIN_FIELD = ',("(?:[^"]|"")*"|[^,]*)'
_UNQUOTED = (
    """CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END"""
)

_NAMED_FIELDS = rf"""
WITH lines AS (
    SELECT * EXCLUDE (csv_text), unnest(string_split_regex(csv_text, '\r?\n')[2:]) AS line FROM exam_files
), split AS (
    SELECT *, [nullif({_UNQUOTED}, '') FOR field IN regexp_extract_all(',' || line, '{_QUOTED_OR_PLAIN_FIELD}', 1)] AS f
    FROM lines WHERE line <> ''
), named AS (
    SELECT *, {", ".join(f"f[{position}] AS {name}" for position, name in enumerate(FIELDS, start=1))} FROM split
)"""

DELIVERED_RECORDS = f"""{_NAMED_FIELDS}
SELECT file_id, exported_at, patient_id, age, {AGE_GROUP} AS age_group, patient_sex AS sex, left_fundus, right_fundus,
       left_keywords, right_keywords, {TYPED_FLAGS}, diagnostic_label, len(f) <> {len(FIELDS)} AS is_malformed
FROM (SELECT *, {parse_integer_sql("patient_age")} AS age FROM named)
"""

REJECTED_RECORDS = f"""{_NAMED_FIELDS}
SELECT file_id, file_name, patient_id, line AS record_text,
       CASE WHEN len(f) <> {len(FIELDS)} THEN 'malformed' ELSE 'unusable_id' END AS reason
FROM named WHERE len(f) <> {len(FIELDS)} OR regexp_full_match(patient_id, '[0-9]{{1,18}}') IS NOT TRUE
"""

PATIENT_TABLE_MERGE = f"""
WITH known AS MATERIALIZED (SELECT * FROM ({PATIENT_TABLE}) WHERE patient_id IS NOT NULL),
changes AS MATERIALIZED (
    SELECT * FROM (
        SELECT * REPLACE (TRY_CAST(patient_id AS BIGINT) AS patient_id) FROM ({DELIVERED_RECORDS})
        WHERE NOT is_malformed AND regexp_full_match(patient_id, '[0-9]{{1,18}}')
    )
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY exported_at DESC, file_id DESC, {FACT_ORDER}) = 1
)
SELECT patient_id, age, sex, {FLAG_LIST}, file_id,
       CASE WHEN patient_id IN (SELECT patient_id FROM known) THEN 'updated' ELSE 'inserted' END AS outcome
FROM changes
UNION ALL
SELECT patient_id, age, sex, {FLAG_LIST}, NULL, 'kept' FROM known ANTI JOIN changes USING (patient_id)
"""
