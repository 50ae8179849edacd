SELECT pId, date, goodnessScore AS rating
FROM survey_responses
WHERE sId IN ('DAILY', 'EVENING') AND goodnessScore BETWEEN 0 AND 10
    AND pId IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pId, date ORDER BY receivedAt DESC, goodnessScore DESC) = 1
