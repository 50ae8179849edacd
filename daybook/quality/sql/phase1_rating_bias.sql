-- uses: phase1_diary, phase_surveys
WITH last_ratings AS (
    SELECT pId, goodnessScore
    FROM phase_surveys
    WHERE sId = 'DAILY' AND goodnessScore BETWEEN 0 AND 10
    QUALIFY
        row_number() OVER (PARTITION BY pId, date ORDER BY receivedAt DESC, goodnessScore DESC) = 1
)
SELECT
    pId,
    count(*) AS n_rows,
    count(DISTINCT date) AS n_days,
    count(*) FILTER (goodness = -1) AS n_unanswered,
    avg(goodness) AS reported_mean,
    clean_mean,
    avg(goodness) - clean_mean AS bias
FROM phase1_diary
LEFT JOIN (SELECT pId, avg(goodnessScore) AS clean_mean FROM last_ratings GROUP BY pId) USING (pId)
GROUP BY pId, clean_mean
