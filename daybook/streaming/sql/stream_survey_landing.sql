SELECT DISTINCT surveyId, pId, sId, date, goodnessScore, note, receivedAt
FROM survey_responses
WHERE surveyId IS NOT NULL AND pId IS NOT NULL AND sId IS NOT NULL AND date IS NOT NULL
