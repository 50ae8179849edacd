WITH lags AS (
    SELECT source, date_trunc('month', date)::DATE AS month, (receivedAt::DATE - date)::INT AS lag
    FROM (
        SELECT 'survey_responses' AS source, date, receivedAt FROM survey_responses
        UNION ALL
        SELECT 'fitbit_data', date, receivedAt FROM fitbit_data
    )
    WHERE date IS NOT NULL
),
ranked AS (
    SELECT
        *,
        100 * count(*) OVER (PARTITION BY source, month ORDER BY lag) AS reached,
        count(*) OVER (PARTITION BY source, month) AS n
    FROM lags
)
SELECT
    source, month,
    count(*) AS n_rows,
    count(*) FILTER (lag > 1) AS n_late,
    min(lag) FILTER (reached >= 50 * n) AS median_lag,
    min(lag) FILTER (reached >= 95 * n) AS p95_lag,
    min(lag) FILTER (reached >= 99 * n) AS p99_lag,
    max(lag) AS max_lag
FROM ranked
GROUP BY source, month
