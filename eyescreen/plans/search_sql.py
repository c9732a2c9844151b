"""DuckDB reference queries over the input tables, used by the tests to verify the saved searches."""

from eyescreen.plans.cohort_sql import EXAM_DETAILS
from eyescreen.plans.features_sql import CURRENT_FILES
from eyescreen.plans.text_sql import EXAM_TOKENS

COHORT_SEARCH = f"""
WITH details AS MATERIALIZED ({EXAM_DETAILS}), found AS (
    SELECT 'women_50_cataract' AS search_name, * FROM details WHERE sex = 'Female' AND age >= 50 AND flag_c = 1
    UNION ALL SELECT 'healthy_60', * FROM details WHERE age >= 60 AND flag_n = 1
    UNION ALL SELECT 'glaucoma_or_myopia_not_diabetic', * FROM details
    WHERE (flag_g = 1 OR flag_m = 1) AND flag_d IS DISTINCT FROM 1
)
SELECT search_name, exam_id, patient_id, age, file_name, image_id
FROM found LEFT JOIN ({CURRENT_FILES}) USING (file_name)
"""

KEYWORD_BOOLEAN_SEARCH = f"""
WITH texts AS MATERIALIZED ({EXAM_TOKENS})
SELECT search_name, exam_id, patient_id, keywords FROM (
    SELECT 'confirmed_glaucoma' AS search_name, * FROM texts
    WHERE list_has_any(tokens, ['glaucoma', 'cupping']) AND NOT list_has_any(tokens, ['suspect', 'possible'])
    UNION ALL SELECT 'macular_not_dry', * FROM texts
    WHERE NOT list_contains(tokens, 'dry') AND (
        list_contains(tokens, 'drusen')
        OR list_contains([tokens[i] || ' ' || tokens[i + 1] FOR i IN range(1, len(tokens))], 'macular degeneration')
    )
    UNION ALL SELECT 'cataract_with_retinopathy', * FROM texts WHERE list_has_all(tokens, ['cataract', 'retinopathy'])
)
"""
