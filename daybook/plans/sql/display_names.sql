-- uses: tidy_catalog
WITH RECURSIVE rules AS (
    SELECT row_number() OVER (ORDER BY ruleId) AS step, oldText, newText FROM activity_replacements
),
corrected AS (
    SELECT DISTINCT name, name AS display_name, 0::BIGINT AS step FROM tidy_catalog
    UNION ALL
    SELECT name, replace(display_name, oldText, newText), rules.step
    FROM corrected
    JOIN rules ON rules.step = corrected.step + 1
)
SELECT name, display_name FROM corrected WHERE step = (SELECT count(*) FROM rules)
