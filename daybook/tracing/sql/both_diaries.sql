-- uses: phase1_diary, phase2_diary
SELECT *, 'PHASE_1' AS phaseId, 1 AS has_evening FROM phase1_diary
UNION ALL BY NAME
SELECT *, 'PHASE_2' AS phaseId FROM phase2_diary
