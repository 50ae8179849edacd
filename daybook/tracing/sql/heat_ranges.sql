-- uses: both_diaries
SELECT
    pId, phaseId, 0 AS goodness_low, 10 AS goodness_high,
    min(steps) AS steps_low, max(steps) AS steps_high,
    min(sleep) AS sleep_low, max(sleep) AS sleep_high
FROM both_diaries
GROUP BY ALL
