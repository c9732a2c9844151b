"""DuckDB reference queries over the input tables, used by tests to verify the cohort jobs."""

from eyescreen.diagnoses import FLAG_COLUMNS, LETTERS, TOTAL_COLUMNS, flag_column_name


def parse_integer_sql(expr: str) -> str:
    """Build SQL that parses a string expression as an integer, truncating toward zero."""
    stripped = rf"regexp_replace({expr}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')"
    digits = f"'0' || regexp_extract({stripped}, '^[+-]?([0-9]*)', 1)"
    return f"""CASE WHEN regexp_full_match({stripped}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
        THEN TRY_CAST(regexp_extract({stripped}, '^-?') || {digits} AS INTEGER) END"""


FLAG_LIST = ", ".join(FLAG_COLUMNS)
LETTER_LIST = ", ".join(f"'{letter}'" for letter in LETTERS)
FLAG_SUMS = ", ".join(
    f"sum({flag})::BIGINT AS {total}"
    for flag, total in zip(FLAG_COLUMNS, TOTAL_COLUMNS, strict=True)
)
TYPED_FLAGS = ", ".join(f"{parse_integer_sql(flag)} AS {flag}" for flag in FLAG_COLUMNS)
AGE_GROUP = """CASE WHEN age BETWEEN 0 AND 20 THEN '0-20'
    WHEN age BETWEEN 21 AND 80 THEN ((age - 1) // 10 * 10 + 1) || '-' || ((age - 1) // 10 * 10 + 10)
    ELSE '81+' END"""
DIAGNOSES = f"SELECT unnest([{LETTER_LIST}]) AS diagnosis, unnest(range({len(LETTERS)})) AS diagnosis_no"


def unpivot_flags_sql(table: str) -> str:
    """Build SQL that unpivots the flag columns of ``table`` to one row per input row and diagnosis."""
    selects = [
        f"SELECT *, '{letter}' AS diagnosis, {flag_column_name(letter)} AS flag FROM {table}"
        for letter in LETTERS
    ]
    return " UNION ALL ".join(selects)


EXAM_DETAILS = f"""
SELECT *, {AGE_GROUP} AS age_group, patient_sex AS sex,
       {" + ".join(f"{flag}::BIGINT" for flag in FLAG_COLUMNS)} AS diagnosis_count,
       CASE eye WHEN 'left' THEN left_fundus WHEN 'right' THEN right_fundus END AS file_name,
       CASE eye WHEN 'left' THEN left_keywords WHEN 'right' THEN right_keywords END AS keywords,
       upper(trim(diagnostic_label, ' ')) AS label
FROM (SELECT * REPLACE ({TYPED_FLAGS}), {parse_integer_sql("patient_age")} AS age FROM exams)
"""

TYPED_EXAMS = f"SELECT exam_id, patient_id, age, age_group, sex, {FLAG_LIST}, diagnosis_count FROM ({EXAM_DETAILS})"

PATIENT_TABLE = f"""
SELECT patient_id, exam_id, age, age_group, sex, {FLAG_LIST}, count(*) OVER (PARTITION BY patient_id) AS exam_count
FROM ({TYPED_EXAMS})
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY exam_id) = 1
"""

WITH_COHORT = f"""
WITH typed AS MATERIALIZED ({TYPED_EXAMS}), patients AS MATERIALIZED ({PATIENT_TABLE}), diagnoses AS ({DIAGNOSES}),
     exam_flags AS ({unpivot_flags_sql("typed")}), patient_flags AS ({unpivot_flags_sql("patients")})
"""

EXAM_DIAGNOSES = f"{WITH_COHORT} SELECT diagnosis, exam_id, patient_id, age, sex FROM exam_flags WHERE flag = 1"

MULTI_DIAGNOSIS_EXAMS = f"SELECT * FROM ({TYPED_EXAMS}) WHERE diagnosis_count > 1"

DATASET_OVERVIEW = f"""{WITH_COHORT}
SELECT count(*) AS exam_count, (SELECT count(*) FROM patients) AS patient_count,
       count(*) FILTER (diagnosis_count > 1) AS multi_diagnosis_count, {FLAG_SUMS}
FROM typed
"""

AGE_GROUP_COUNTS = f"""{WITH_COHORT}
SELECT age_group, count(*) AS exam_count,
       count(*) FILTER (exam_id IN (SELECT exam_id FROM patients)) AS patient_count
FROM typed GROUP BY age_group
"""

SEX_COUNTS = f"""{WITH_COHORT}
SELECT sex, count(*) AS exam_count, count(*) FILTER (exam_id IN (SELECT exam_id FROM patients)) AS patient_count,
       (row_number() OVER (ORDER BY sex NULLS FIRST))::INTEGER AS sort_position
FROM typed GROUP BY sex
"""

PATIENT_DIAGNOSES_BY_AGE = (
    f"SELECT age_group, {FLAG_SUMS} FROM ({PATIENT_TABLE}) GROUP BY age_group"
)

PATIENT_DIAGNOSES_BY_SEX = (
    f"SELECT sex, {FLAG_SUMS} FROM ({PATIENT_TABLE}) GROUP BY sex"
)

EXAM_DIAGNOSES_BY_AGE = (
    f"SELECT age_group, {FLAG_SUMS} FROM ({TYPED_EXAMS}) GROUP BY age_group"
)

MEAN_AGE_BY_DIAGNOSIS = f"""{WITH_COHORT}
SELECT diagnosis, count(exam_id) AS exam_count,
       (sign(sum(age)) * ((2 * abs(sum(age)) + count(age)) // nullif(2 * count(age), 0)))::DOUBLE AS mean_age
FROM diagnoses LEFT JOIN (SELECT * FROM exam_flags WHERE flag = 1) USING (diagnosis)
GROUP BY diagnosis
"""

MULTI_DIAGNOSIS_DEMOGRAPHICS = f"""
SELECT sex, age_group, count(*) AS exam_count,
       (row_number() OVER (ORDER BY age_group, sex NULLS FIRST))::INTEGER AS sort_position
FROM ({MULTI_DIAGNOSIS_EXAMS}) GROUP BY sex, age_group
"""

DIAGNOSIS_BURDEN_BY_AGE = f"""
SELECT age_group, (sign(total) * ((200 * abs(total) + n) // nullif(2 * n, 0)))::DOUBLE / 100 AS mean_count, exam_count
FROM (SELECT age_group, sum(diagnosis_count) AS total, count(diagnosis_count) AS n, count(patient_id) AS exam_count
      FROM ({TYPED_EXAMS}) GROUP BY age_group)
"""

DIAGNOSIS_BURDEN_ANOVA = f"""
WITH centred AS (
    SELECT age_group, diagnosis_count AS x, avg(diagnosis_count) OVER (PARTITION BY age_group) AS group_mean,
           avg(diagnosis_count) OVER () AS grand_mean
    FROM ({TYPED_EXAMS}) WHERE diagnosis_count IS NOT NULL
), sums AS (
    SELECT count(*) AS exam_count, count(DISTINCT age_group)::INTEGER AS group_count,
           sum(pow(group_mean - grand_mean, 2)) AS ss_between, sum(pow(x - group_mean, 2)) AS ss_within
    FROM centred
)
SELECT *, CASE WHEN group_count > 1 AND ss_within > 0
               THEN (ss_between / (group_count - 1)) / (ss_within / (exam_count - group_count)) END AS f_statistic
FROM sums
"""

LIMITED_EXAMS_BY_AGE = " UNION ALL ".join(
    f"""SELECT {row_limit} AS row_limit, age_group, count(patient_id) AS exam_count
        FROM (SELECT * FROM ({TYPED_EXAMS}) ORDER BY exam_id LIMIT {row_limit}) GROUP BY age_group"""
    for row_limit in (1_000, 10_000, 50_000, 100_000)
)

_RATES = """count(*) FILTER (flag IN (0, 1)) AS patient_count, count(*) FILTER (flag = 1) AS case_count,
    count(*) FILTER (flag = 1) / nullif(count(*) FILTER (flag IN (0, 1)), 0) AS rate"""

DIAGNOSIS_PREVALENCE = f"""{WITH_COHORT}
SELECT 'sex_age_group' AS breakdown, sex, age_group, diagnosis, {_RATES}
FROM patient_flags GROUP BY sex, age_group, diagnosis
UNION ALL SELECT 'sex', sex, NULL, diagnosis, {_RATES} FROM patient_flags GROUP BY sex, diagnosis
UNION ALL SELECT 'age_group', NULL, age_group, diagnosis, {_RATES} FROM patient_flags GROUP BY age_group, diagnosis
UNION ALL SELECT 'all', NULL, NULL, diagnosis, {_RATES} FROM patient_flags GROUP BY diagnosis
"""

HIGHEST_RISK_GROUP = f"""{WITH_COHORT}
SELECT * FROM (
    SELECT diagnosis, sex, age_group, {_RATES} FROM patient_flags
    WHERE sex IN ('Male', 'Female') AND age >= 0 AND diagnosis <> 'N' AND flag IN (0, 1)
    GROUP BY diagnosis, sex, age_group
)
QUALIFY row_number() OVER (PARTITION BY diagnosis ORDER BY rate DESC, patient_count DESC, age_group, sex) = 1
"""

DIAGNOSIS_COOCCURRENCE = f"""{WITH_COHORT},
cases AS (SELECT exam_id, diagnosis FROM patient_flags WHERE flag = 1),
counts AS (
    SELECT a.diagnosis AS diagnosis_a, b.diagnosis AS diagnosis_b,
           (SELECT count(*) FROM cases WHERE diagnosis = a.diagnosis) AS count_a,
           (SELECT count(*) FROM cases WHERE diagnosis = b.diagnosis) AS count_b,
           (SELECT count(*) FROM cases x JOIN cases y USING (exam_id)
            WHERE x.diagnosis = a.diagnosis AND y.diagnosis = b.diagnosis) AS both_count
    FROM diagnoses a JOIN diagnoses b ON a.diagnosis_no < b.diagnosis_no
)
SELECT *, both_count * (SELECT count(*) FROM patients) / nullif(count_a * count_b, 0) AS lift FROM counts
"""

SEX_CODE = "CASE lower(trim(sex, ' ')) WHEN 'male' THEN 0 WHEN 'female' THEN 1 END"

DEMOGRAPHIC_CORRELATIONS = f"""{WITH_COHORT},
pairs AS (
    SELECT diagnosis, flag, unnest(['age', 'sex_code']) AS feature, unnest([age, {SEX_CODE}]) AS x
    FROM patient_flags WHERE flag IN (0, 1)
)
SELECT feature, diagnosis, count(x) AS pair_count,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT flag) > 1 THEN corr(x, flag) END AS correlation
FROM (SELECT diagnosis, unnest(['age', 'sex_code']) AS feature FROM diagnoses)
LEFT JOIN (SELECT * FROM pairs WHERE x IS NOT NULL) USING (feature, diagnosis)
GROUP BY feature, diagnosis
"""

DEMOGRAPHIC_ASSOCIATION_TESTS = f"""{WITH_COHORT},
members AS (
    SELECT 'sex' AS factor, sex AS level, diagnosis, flag FROM patient_flags WHERE sex IN ('Male', 'Female')
    UNION ALL SELECT 'age_group', age_group, diagnosis, flag FROM patient_flags WHERE age >= 0
), observed AS (
    SELECT factor, diagnosis, count(*) AS n, sum(flag) AS ones, sum(1 - flag) AS zeros
    FROM members WHERE flag IN (0, 1) GROUP BY factor, diagnosis, level
), expected AS (
    SELECT *, n * sum(ones) OVER test / sum(n) OVER test AS e1, n * sum(zeros) OVER test / sum(n) OVER test AS e0
    FROM observed WINDOW test AS (PARTITION BY factor, diagnosis)
), tests AS (
    SELECT factor, diagnosis, coalesce(sum(n), 0)::BIGINT AS patient_count, count(n)::INTEGER AS group_count,
           CASE WHEN count(n) > 1
                THEN sum(pow(ones - e1, 2) / nullif(e1, 0) + pow(zeros - e0, 2) / nullif(e0, 0)) END AS chi_square
    FROM (SELECT diagnosis, unnest(['sex', 'age_group']) AS factor FROM diagnoses)
    LEFT JOIN expected USING (factor, diagnosis)
    GROUP BY factor, diagnosis
)
SELECT *, sqrt(chi_square / patient_count) AS cramers_v FROM tests
"""
