-- uses: phase_surveys
WITH categories AS (
    SELECT unnest(['PHASE_1', 'PHASE_2']) AS phaseId, score::INT AS score
    FROM range(-1, 11) t(score)
)
SELECT
    c.phaseId, score,
    count(pId) AS n_responses,
    count(DISTINCT pId) AS n_participants,
    count(pId) / nullif(sum(count(pId)) OVER (PARTITION BY c.phaseId), 0) AS share
FROM categories c
LEFT JOIN phase_surveys s ON s.phaseId = c.phaseId AND goodnessScore = score AND sId <> 'MORNING'
GROUP BY c.phaseId, score
