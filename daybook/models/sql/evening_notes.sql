SELECT
    surveyId, pId, date, if(goodnessScore BETWEEN 0 AND 10, goodnessScore, NULL) AS goodness, note
FROM survey_responses
WHERE sId IN ('DAILY', 'EVENING') AND date IS NOT NULL AND trim(note, ' ') <> ''
