-- uses: calendar_answers
WITH numbered AS (
    SELECT *, phase_day - row_number() OVER (PARTITION BY pId, phaseId ORDER BY date) AS run
    FROM calendar_answers
    WHERE NOT answered
)
SELECT
    pId, phaseId, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS n_days,
    max(date) + 1 < endDate AS resumed
FROM numbered
GROUP BY pId, phaseId, endDate, run
