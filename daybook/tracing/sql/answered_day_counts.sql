-- uses: phase_surveys
SELECT
    pId, phaseId, date,
    count(*) FILTER (sId = 'MORNING') AS n_mornings,
    count(*) FILTER (sId <> 'MORNING') AS n_evenings
FROM phase_surveys
GROUP BY ALL
