-- uses: day_ratings, day_activities, phase_calendar
SELECT
    pId, activityId,
    count(done.activityId) AS n_with,
    count(*) - n_with AS n_without,
    avg(rating) FILTER (done.activityId IS NOT NULL) AS mean_with,
    avg(rating) FILTER (done.activityId IS NULL) AS mean_without,
    mean_with - mean_without AS lift
FROM day_ratings
JOIN phase_calendar USING (pId, date)
JOIN (SELECT DISTINCT pId, activityId FROM day_activities) tried USING (pId)
LEFT JOIN day_activities done USING (pId, date, activityId)
WHERE phaseId = 'PHASE_1'
GROUP BY pId, tried.activityId
HAVING n_with >= 3 AND n_without >= 3
