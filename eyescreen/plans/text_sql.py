"""DuckDB reference queries over the input tables, used by the tests to verify the text feature jobs."""

from eyescreen.plans.cohort_sql import EXAM_DETAILS

EXAM_TOKENS = rf"""
SELECT exam_id, patient_id, keywords, label, regexp_extract_all(lower(coalesce(keywords, '')), '[\pL\pN]+') AS tokens
FROM ({EXAM_DETAILS})
"""

KEYWORD_PHRASE_COUNTS = rf"""
SELECT phrase, count(DISTINCT exam_id) AS exam_count, count(DISTINCT patient_id) AS patient_count
FROM (
    SELECT exam_id, patient_id, lower(trim(regexp_replace(piece, '[ \t-\r]+', ' ', 'g'), ' ')) AS phrase
    FROM (SELECT *, unnest(string_split_regex(keywords, '[,\x{{FF0C}}]')) AS piece FROM ({EXAM_DETAILS}))
)
WHERE phrase <> '' GROUP BY phrase
"""

KEYWORD_TFIDF = f"""
SELECT *, term_count * ln(((SELECT count(*) FROM exams) + 1) / (document_count + 1)) AS weight
FROM (
    SELECT exam_id, token, count(*)::INTEGER AS term_count, count(*) OVER (PARTITION BY token) AS document_count
    FROM (SELECT exam_id, unnest(tokens) AS token FROM ({EXAM_TOKENS})) GROUP BY exam_id, token
)
"""

TEXT_VECTORS = f"""
WITH texts AS MATERIALIZED ({EXAM_TOKENS}), means AS (
    SELECT exam_id, count(*) AS known_count,
           [{", ".join(f"avg(word_vector[{position}])" for position in range(1, 17))}] AS text_vector
    FROM (SELECT exam_id, unnest(tokens) AS token FROM texts) JOIN word_vectors USING (token) GROUP BY exam_id
)
SELECT exam_id, len(tokens)::INTEGER AS token_count, coalesce(known_count, 0)::INTEGER AS known_count, text_vector
FROM texts LEFT JOIN means USING (exam_id)
"""
