-- uses: phase_surveys, dated_details
SELECT pId, count(activityId) AS n_activities, count(DISTINCT activityId) AS n_distinct_activities
FROM phase_surveys
JOIN dated_details USING (pId, date)
WHERE phaseId = 'PHASE_1'
GROUP BY pId
