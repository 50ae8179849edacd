-- uses: phase_calendar
WITH known AS (
    SELECT pId, unnest(['PHASE_1', 'PHASE_2']) AS phaseId
    FROM (SELECT pId FROM report_roster UNION SELECT pId FROM user_study_phases)
    WHERE pId IS NOT NULL
),
listed AS (
    SELECT pId, phaseId, count(p.pId) AS n_rows, min(endDate - startDate)::INT AS length
    FROM known
    LEFT JOIN user_study_phases p USING (pId, phaseId)
    GROUP BY ALL
)
SELECT
    pId, phaseId,
    pId IN (SELECT pId FROM report_roster) AS on_roster,
    n_rows,
    CASE
        WHEN n_rows = 0 THEN 'missing'
        WHEN n_rows > 1 THEN 'repeated'
        WHEN length IS NULL THEN 'unbounded'
        WHEN length <= 0 THEN 'empty'
        WHEN pId IN (SELECT pId FROM phase_calendar GROUP BY pId, date HAVING count(*) > 1)
            THEN 'overlap'
        ELSE 'ok'
    END AS status,
    if(n_rows = 1 AND length > 0, length, NULL) AS n_days
FROM listed
