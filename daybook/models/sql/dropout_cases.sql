-- uses: phase_windows
SELECT
    pId, startDate,
    NOT EXISTS (FROM survey_responses r WHERE r.pId = w.pId AND date - startDate >= 35) AS dropped
FROM phase_windows w
WHERE phaseId = 'PHASE_1'
