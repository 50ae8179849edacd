-- uses: detail_roles, tidy_catalog
SELECT
    activityId,
    (SELECT min(name) FROM tidy_catalog c WHERE c.activityId = d.activityId) AS name,
    count(*) AS n_rows,
    count(*) FILTER (is_planned) AS n_planned,
    count(*) FILTER (is_completed) AS n_completed,
    avg(score) FILTER (score BETWEEN 0 AND 10) AS mean_score
FROM detail_roles d
WHERE activityId IS NOT NULL
GROUP BY activityId
