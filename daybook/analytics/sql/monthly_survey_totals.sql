-- uses: due_surveys
SELECT
    coalesce(label, 'ALL') AS month,
    coalesce(sId, 'ALL') AS kind,
    count(*) AS n_rows,
    count(DISTINCT pId) AS n_participants,
    count(*) FILTER (goodnessScore = -1) AS n_unanswered,
    count(*) FILTER (note <> '') AS n_with_note,
    avg(goodnessScore) FILTER (goodnessScore BETWEEN 0 AND 10) AS mean_goodness
FROM (SELECT *, strftime(date, '%Y-%m') AS label FROM due_surveys)
WHERE pId IS NOT NULL AND date IS NOT NULL
GROUP BY CUBE (label, sId)
HAVING count(*) > 0
