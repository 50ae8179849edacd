-- uses: day_activities, day_ratings
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY activityId) AS own_days FROM day_activities
)
SELECT
    a.activityId AS activity_a,
    b.activityId AS activity_b,
    count(*) AS n_days,
    count(DISTINCT pId) AS n_participants,
    count(*) * (SELECT count(DISTINCT (pId, date)) FROM day_activities)
        / (a.own_days * b.own_days) AS lift,
    avg(rating) AS mean_rating
FROM counted a
JOIN counted b USING (pId, date)
LEFT JOIN day_ratings USING (pId, date)
WHERE a.activityId < b.activityId
GROUP BY a.activityId, b.activityId, a.own_days, b.own_days
HAVING count(*) >= 10
