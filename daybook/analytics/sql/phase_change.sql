-- uses: daily_values, phase_calendar
WITH means AS (
    SELECT pId, measure, phaseId, count(*) AS n, avg(value) AS mean
    FROM daily_values
    JOIN phase_calendar USING (pId, date)
    GROUP BY ALL
)
SELECT
    pId, measure, one.n AS n_phase1, two.n AS n_phase2,
    one.mean AS mean_phase1, two.mean AS mean_phase2, two.mean - one.mean AS change
FROM (FROM means WHERE phaseId = 'PHASE_1') one
JOIN (FROM means WHERE phaseId = 'PHASE_2') two USING (pId, measure)
