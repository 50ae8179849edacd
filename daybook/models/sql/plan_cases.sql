-- uses: dated_details
SELECT pId, date, activityId, bool_or(is_completed) AS completed
FROM dated_details
SEMI JOIN (FROM survey_responses WHERE sId = 'EVENING') USING (pId, date)
WHERE activityId IS NOT NULL
GROUP BY ALL
HAVING bool_or(is_planned)
