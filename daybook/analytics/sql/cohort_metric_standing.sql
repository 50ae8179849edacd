-- uses: metric_values
SELECT
    pId, phase, variable, value,
    count(*) OVER peers AS n_peers,
    median(value) OVER peers AS cohort_median,
    (
        rank() OVER (peers ORDER BY value) - 1
        + count(*) OVER (PARTITION BY phase, variable, value) / 2
    ) / count(*) OVER peers AS standing
FROM metric_values
WHERE value IS NOT NULL
WINDOW peers AS (PARTITION BY phase, variable)
