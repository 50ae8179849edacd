WITH dated_phases AS (
    SELECT *
    FROM user_study_phases
    QUALIFY count(*) OVER (PARTITION BY pId, phaseId) = 1
        AND startDate IS NOT NULL AND endDate IS NOT NULL
)
SELECT
    surveyId, r.pId, sId, date, goodnessScore,
    CASE
        WHEN surveyId IS NULL OR r.pId IS NULL OR sId IS NULL OR date IS NULL THEN 'missing_key'
        WHEN sId NOT IN ('DAILY', 'MORNING', 'EVENING') THEN 'unknown_kind'
        WHEN goodnessScore < -1 OR goodnessScore > 10 THEN 'bad_rating'
        WHEN NOT regexp_matches(surveyId, '(?s).' || sId || '.') THEN 'id_mismatch'
        WHEN p.pId IS NULL THEN 'no_phase'
        WHEN date < startDate OR date >= endDate THEN 'outside_phase'
    END AS reason
FROM survey_responses r
LEFT JOIN dated_phases p ON p.pId = r.pId AND phaseId = if(sId = 'DAILY', 'PHASE_1', 'PHASE_2')
WHERE reason IS NOT NULL
