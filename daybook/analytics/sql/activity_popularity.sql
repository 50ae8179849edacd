-- uses: day_activities, normalized_catalog
SELECT
    name,
    count(DISTINCT activityId) AS n_ids,
    count(DISTINCT pId) AS n_participants,
    count(DISTINCT (pId, date)) AS n_days,
    rank() OVER (ORDER BY count(DISTINCT pId) DESC) AS rank
FROM day_activities
JOIN (SELECT activityId, min(name) AS name FROM normalized_catalog GROUP BY ALL) USING (activityId)
GROUP BY name
