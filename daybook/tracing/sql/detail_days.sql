SELECT *
FROM survey_response_details
LEFT JOIN (
    SELECT surveyId, pId, date, count(*) AS copies
    FROM survey_responses
    WHERE pId IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
) USING (surveyId)
