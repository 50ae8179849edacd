-- uses: daily_values, phase_calendar
WITH weekly AS (
    SELECT pId, phaseId, (phase_day + 6) // 7 AS week, measure, avg(value) AS mean
    FROM daily_values
    JOIN phase_calendar USING (pId, date)
    GROUP BY ALL
)
SELECT
    phaseId, week, measure,
    count(*) AS n_participants, avg(mean) AS mean_value, stddev_samp(mean) AS sd_value
FROM weekly
GROUP BY ALL
