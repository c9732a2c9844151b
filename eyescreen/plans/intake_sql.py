"""DuckDB reference queries over the input tables, used by the tests to verify the intake jobs."""

import unicodedata


def _ascii_folds() -> str:
    """Build a SQL lookup from non-ASCII code points to the ASCII part of their NFKD form, as DuckDB lacks NFKD."""
    folds = {
        code_point: unicodedata.normalize("NFKD", chr(code_point)).encode(
            "ascii", "ignore"
        )
        for code_point in range(128, 0x20000)
        if unicodedata.decomposition(chr(code_point))
    }
    folds = {
        code_point: list(ascii_bytes)
        for code_point, ascii_bytes in folds.items()
        if ascii_bytes
    }
    return (
        f"SELECT unnest({list(folds)}) AS point, unnest({list(folds.values())}) AS fold"
    )


IS_ACCEPTED = "coalesce(verification_code IN (SELECT verification_code FROM verification_codes), false)"

_SUBMITTED_UPLOADS = " UNION ALL ".join(
    f"""SELECT DISTINCT '{eye}' AS slot, submission_id AS form_id, submitted_at AS uploaded_at,
               '{eye}_' || strftime(submitted_at, '%Y%m%d%H%M%S') || '_' || nullif({eye}_upload_name, '') AS name,
               {eye}_upload_bytes AS file_bytes, {IS_ACCEPTED} AS is_kept,
               patient_age, {eye}_diagnosis AS diagnosis_text
        FROM submissions"""
    for eye in ("left", "right")
)

UPLOADS = rf"""
WITH posted AS MATERIALIZED (
    {_SUBMITTED_UPLOADS}
    UNION ALL
    SELECT DISTINCT 'request', request_id, requested_at, upload_name, upload_bytes, true, NULL, NULL
    FROM prediction_requests
), characters AS (
    SELECT name, position, unicode(name[position]) AS point
    FROM (SELECT name, unnest(generate_series(1, length(name))) AS position FROM (SELECT DISTINCT name FROM posted))
), folded AS (
    SELECT name, flatten(list(CASE WHEN point < 128 THEN [point] ELSE fold END ORDER BY position)) AS points
    FROM characters LEFT JOIN ({_ascii_folds()}) USING (point) GROUP BY name
), joined AS (
    SELECT name, array_to_string(regexp_extract_all(plain, '[^/ \t-\r\x1c-\x1f]+'), '_') AS pieces
    FROM (SELECT name, array_to_string([chr(point) FOR point IN points], '') AS plain FROM folded)
)
SELECT posted.*, nullif(trim(regexp_replace(pieces, '[^A-Za-z0-9_.-]', '', 'g'), '._'), '') AS stored_name
FROM posted LEFT JOIN joined USING (name)
"""

UPLOAD_NAMES = f"SELECT slot, form_id, stored_name FROM ({UPLOADS})"

VERIFIED_SUBMISSIONS = f"SELECT DISTINCT submission_id, submitted_at, {IS_ACCEPTED} AS is_accepted FROM submissions"

UPLOAD_STORE_UPSERT = f"""
SELECT stored_name, slot, form_id, uploaded_at, count(*) OVER (PARTITION BY stored_name) AS upload_count, file_bytes
FROM ({UPLOADS}) WHERE is_kept AND stored_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stored_name ORDER BY uploaded_at DESC, form_id DESC, slot <> 'request') = 1
"""

SUBMISSION_INTAKE = f"""
SELECT strftime(submitted_at, '%Y-%m-%dT%H:%M:%S.%f') AS timestamp, nullif(patient_age, '') AS patient_age,
       left_eye_filename, right_eye_filename,
       nullif(left_diagnosis, '') AS left_diagnosis, nullif(right_diagnosis, '') AS right_diagnosis,
       nullif(left_notes, '') AS left_notes, nullif(right_notes, '') AS right_notes, verification_code
FROM (SELECT DISTINCT * FROM submissions WHERE {IS_ACCEPTED})
JOIN (
    SELECT form_id AS submission_id, max(stored_name) FILTER (slot = 'left') AS left_eye_filename,
           max(stored_name) FILTER (slot = 'right') AS right_eye_filename
    FROM ({UPLOADS}) GROUP BY form_id
) USING (submission_id)
"""

FORM_VIOLATIONS = rf"""
SELECT 'submission' AS form_name, submission_id AS form_id, 'missing_left_image' AS violation
FROM submissions WHERE coalesce(left_upload_name, '') = ''
UNION SELECT 'submission', submission_id, 'missing_right_image' FROM submissions
WHERE coalesce(right_upload_name, '') = ''
UNION SELECT 'submission', submission_id, 'missing_age' FROM submissions WHERE coalesce(patient_age, '') = ''
UNION SELECT 'submission', submission_id, 'invalid_code' FROM submissions WHERE NOT {IS_ACCEPTED}
UNION SELECT 'request', request_id, 'missing_image' FROM prediction_requests WHERE coalesce(upload_name, '') = ''
UNION SELECT 'request', request_id, 'missing_eye' FROM prediction_requests
WHERE regexp_matches(diagnostic_text, '[^\pZ\t-\r\x85]') AND coalesce(eye, '') NOT IN ('left', 'right')
"""
