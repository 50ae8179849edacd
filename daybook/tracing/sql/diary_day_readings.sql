-- uses: answered_day_counts, worn_days
SELECT pId, phaseId, date, n_worn, steps_rows, sleep_rows
FROM answered_day_counts
LEFT JOIN (
    SELECT
        pId, date, n_worn,
        count(*) FILTER (fitbitDataType = 'steps') AS steps_rows,
        count(*) FILTER (fitbitDataType = 'sleep') AS sleep_rows
    FROM worn_days
    JOIN fitbit_data USING (pId, date)
    GROUP BY ALL
) USING (pId, date)
