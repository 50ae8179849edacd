-- uses: both_diaries
SELECT
    pId, phaseId, sum(goodness)::BIGINT AS goodness_total, count(goodness) AS goodness_count,
    round_even(sum(goodness) * 10 / count(goodness), 0) / 10 AS avg_goodness
FROM both_diaries
GROUP BY ALL
