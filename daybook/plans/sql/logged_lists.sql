-- uses: activity_log, display_names
SELECT
    pId, date,
    list(name ORDER BY lower(name), name) AS names,
    list(display_name ORDER BY lower(name), name) AS shown
FROM activity_log
JOIN display_names USING (name)
GROUP BY pId, date
