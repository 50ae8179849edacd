-- uses: phase_preferences, tidy_catalog, display_names
WITH spellings AS (
    SELECT pId, min(name) AS name
    FROM phase_preferences
    JOIN tidy_catalog USING (activityId)
    GROUP BY pId, lower(name)
)
SELECT
    pId,
    string_agg(name, ', ' ORDER BY lower(name)) AS names,
    string_agg(display_name, ', ' ORDER BY lower(name)) AS shown
FROM spellings
JOIN display_names USING (name)
GROUP BY pId
