-- uses: phase_surveys, dated_details
SELECT
    pId,
    sum(nullif(score, -1))::BIGINT AS score_total,
    count(nullif(score, -1)) AS score_count,
    round(score_total * 10 / score_count) / 10 AS avg_activity_score
FROM phase_surveys
JOIN dated_details USING (pId, date)
WHERE phaseId = 'PHASE_1'
GROUP BY pId
