SELECT pId, phaseId, startDate, endDate
FROM user_study_phases
WHERE pId IS NOT NULL AND phaseId IN ('PHASE_1', 'PHASE_2')
QUALIFY count(*) OVER (PARTITION BY pId, phaseId) = 1 AND startDate < endDate
