-- uses: activity_log, display_names
WITH spellings AS (
    SELECT pId, date, role, min(name) AS name
    FROM activity_log UNPIVOT (applies FOR role IN (is_planned, is_completed))
    WHERE applies
    GROUP BY pId, date, role, lower(name)
)
SELECT
    pId, date, role,
    list(name ORDER BY lower(name)) FILTER (name IS NOT NULL) AS names,
    list(display_name ORDER BY lower(name)) FILTER (name IS NOT NULL) AS shown,
    count(name) AS n_names
FROM spellings
LEFT JOIN display_names USING (name)
GROUP BY pId, date, role
