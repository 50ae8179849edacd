-- uses: dated_details, tidy_catalog
SELECT surveyId, activityId, pId, date, name, is_planned, is_completed, nullif(score, -1) AS score
FROM dated_details
LEFT JOIN tidy_catalog USING (activityId)
