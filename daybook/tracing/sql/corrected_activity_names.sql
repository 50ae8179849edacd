-- uses: activity_catalog
SELECT name, display_name, count(*) AS n_rows
FROM activity_catalog
WHERE name <> display_name
GROUP BY ALL
