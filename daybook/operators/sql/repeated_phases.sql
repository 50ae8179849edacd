SELECT pId, phaseId, count(*) AS n_rows
FROM user_study_phases
WHERE pId IS NOT NULL AND phaseId IN ('PHASE_1', 'PHASE_2')
GROUP BY ALL
HAVING count(*) > 1
