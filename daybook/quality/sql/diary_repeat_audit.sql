-- uses: phase1_diary, phase2_diary, wearable_rows
WITH days AS (
    SELECT pId, 'PHASE_1' AS phaseId, date, count(*) AS n_diary_rows FROM phase1_diary GROUP BY ALL
    UNION ALL
    SELECT pId, 'PHASE_2', date, count(*) FROM phase2_diary GROUP BY ALL
)
SELECT
    pId, phaseId, date,
    n_diary_rows // coalesce(n, 1) AS survey_factor, coalesce(n, 1) AS wearable_factor, n_diary_rows
FROM days
LEFT JOIN (SELECT pId, date, count(*) AS n FROM wearable_rows GROUP BY ALL) USING (pId, date)
WHERE n_diary_rows > 1
