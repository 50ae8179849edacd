-- uses: phase_preferences, phase_surveys
SELECT
    c.pId, c.activityId,
    count(DISTINCT date) FILTER (sId = 'DAILY') AS n_days1,
    count(DISTINCT date) FILTER (sId = 'DAILY' AND d.activityId IS NOT NULL) AS n_done1,
    count(DISTINCT date) FILTER (sId = 'EVENING') AS n_days2,
    count(DISTINCT date) FILTER (sId = 'EVENING' AND d.activityId IS NOT NULL) AS n_done2,
    n_done2 / nullif(n_days2, 0) - n_done1 / nullif(n_days1, 0) AS rate_change
FROM phase_preferences c
LEFT JOIN phase_surveys s ON s.pId = c.pId
LEFT JOIN survey_response_details d ON d.surveyId = s.surveyId AND d.activityId = c.activityId
GROUP BY c.pId, c.activityId
