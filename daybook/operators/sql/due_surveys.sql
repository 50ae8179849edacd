SELECT
    * REPLACE (upper(left(trim(note, ' '), 1)) || substr(trim(note, ' '), 2) AS note),
    if(sId = 'DAILY', 'PHASE_1', 'PHASE_2') AS phaseId
FROM survey_responses
WHERE sId IN ('DAILY', 'MORNING', 'EVENING')
