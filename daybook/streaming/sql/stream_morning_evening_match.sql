SELECT
    pId, date,
    min(receivedAt) FILTER (sId = 'MORNING') AS morning_received,
    min(receivedAt) FILTER (sId = 'EVENING') AS evening_received,
    if(count(DISTINCT sId) = 2, 'both', lower(min(sId)) || '_only') AS status,
    first(goodnessScore ORDER BY receivedAt DESC, goodnessScore DESC)
        FILTER (sId = 'EVENING' AND goodnessScore BETWEEN 0 AND 10) AS goodness
FROM survey_responses
WHERE sId IN ('MORNING', 'EVENING') AND pId IS NOT NULL AND date IS NOT NULL
GROUP BY pId, date
