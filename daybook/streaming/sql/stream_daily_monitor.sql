-- uses: due_surveys
SELECT
    date, sId,
    count(*) AS n_rows,
    count(*) FILTER (goodnessScore = -1) AS n_unanswered,
    count(*) FILTER (receivedAt::DATE > date) AS n_late,
    avg(goodnessScore) FILTER (goodnessScore BETWEEN 0 AND 10) AS mean_goodness
FROM due_surveys
WHERE date IS NOT NULL
GROUP BY date, sId
