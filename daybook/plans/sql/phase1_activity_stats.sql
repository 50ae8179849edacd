-- uses: phase_surveys, dated_details, repeated_phases
WITH ticks AS (
    SELECT pId, activityId, nullif(score, -1) AS score
    FROM phase_surveys
    JOIN dated_details USING (pId, date)
    WHERE phaseId = 'PHASE_1'
)
SELECT
    pId,
    count(activityId) AS n_activities,
    count(DISTINCT activityId) AS n_distinct_activities,
    round(sum(score) * 10 / count(score)) / 10 AS avg_activity_score
FROM (
    SELECT pId FROM report_roster EXCEPT SELECT pId FROM repeated_phases WHERE phaseId = 'PHASE_1'
)
LEFT JOIN ticks USING (pId)
GROUP BY pId
