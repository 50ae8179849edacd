-- uses: day_activities
WITH RECURSIVE total AS (
    SELECT count(DISTINCT (pId, date)) AS n FROM day_activities
),
frequent AS (
    SELECT pId, date, [activityId] AS ids FROM day_activities
    UNION ALL
    SELECT pId, date, list_append(ids, activityId)
    FROM frequent
    JOIN day_activities USING (pId, date)
    WHERE activityId > ids[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY ids, activityId) >= greatest(2000, (FROM total))
)
SELECT
    array_to_string(ids, '|') AS activity_ids,
    len(ids)::INT AS n_activities,
    count(*) AS n_days,
    count(*) / (FROM total) AS support
FROM frequent
WHERE len(ids) > 1
GROUP BY ids
