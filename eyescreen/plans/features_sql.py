"""DuckDB reference queries over the input tables, used by tests to verify the encoding and case jobs."""

from eyescreen.plans.cohort_sql import (
    EXAM_DETAILS,
    LETTER_LIST,
    SEX_CODE,
    parse_integer_sql,
)
from eyescreen.plans.intake_sql import UPLOADS

# SQL cannot decode images, so check for the PNG signature and the trailing IEND chunk instead.
IS_COMPLETE_PNG = (
    "coalesce(hex(file_bytes) LIKE '89504E470D0A1A0A%49454E44AE426082', false)"
)

ENCODE_DEMOGRAPHICS = f"""
SELECT *, [(code IS NOT DISTINCT FROM sex_code)::DOUBLE FOR code IN [0, 1]]
          || [(band IS NOT DISTINCT FROM age_band)::DOUBLE FOR band IN [0, 1, 2, 3, 4]] AS features
FROM (
    SELECT exam_id, {SEX_CODE} AS sex_code, CASE WHEN age >= 0 THEN least(greatest(age - 1, 0) // 20, 4) END AS age_band
    FROM ({EXAM_DETAILS})
)
"""

ENCODE_LABELS = rf"""
SELECT *, coalesce(letter_index, list_index) AS label_index, coalesce(letter_index <> list_index, false) AS is_conflict
FROM (
    SELECT exam_id, list_position([{LETTER_LIST}], label) - 1 AS letter_index,
           CASE WHEN length(list) = 17 AND regexp_full_match(list, '\[(0,)*1(,0)*\]')
                THEN (strpos(list, '1') // 2 - 1)::INTEGER END AS list_index
    FROM (SELECT *, replace(label_vector, ' ', '') AS list FROM ({EXAM_DETAILS}))
)
"""

CURRENT_FILES = f"""
SELECT file_name, image_id, {IS_COMPLETE_PNG} AS is_readable, count(*) OVER (PARTITION BY file_name) AS file_count
FROM fundus_images
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC, image_id DESC) = 1
"""

LABELLED_PHOTOS = f"""
SELECT file_name, exam_id, patient_id, image_id, eye, age, sex, keywords, label, patient_id % 5 = 0 AS held_out
FROM ({EXAM_DETAILS}) JOIN ({CURRENT_FILES}) USING (file_name)
WHERE is_readable AND patient_id IS NOT NULL AND label IN ({LETTER_LIST})
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY exam_id) = 1
"""

CASE_TABLE_MERGE = rf"""
WITH donated AS MATERIALIZED (
    SELECT stored_name AS file_name, 'submission' AS origin, form_id AS source_id, slot AS eye,
           {parse_integer_sql("patient_age")} AS age, diagnosis_text
    FROM ({UPLOADS})
    WHERE slot <> 'request' AND is_kept AND stored_name IS NOT NULL AND {IS_COMPLETE_PNG}
          AND regexp_matches(diagnosis_text, '[\pL\pN]')
    QUALIFY row_number() OVER (PARTITION BY stored_name ORDER BY uploaded_at DESC, form_id DESC) = 1
)
SELECT * FROM donated
UNION ALL
SELECT file_name, 'archive', exam_id, eye, age, keywords FROM ({LABELLED_PHOTOS}) ANTI JOIN donated USING (file_name)
"""
