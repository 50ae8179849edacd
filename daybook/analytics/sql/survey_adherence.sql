-- uses: calendar_answers
SELECT
    pId, phaseId,
    count(*)::INT AS n_days,
    (count(*) FILTER (answered))::INT AS n_answered_days,
    (count(*) FILTER (complete))::INT AS n_complete_days,
    count(*) FILTER (complete) / count(*) AS adherence,
    max(date) FILTER (answered) AS last_answered
FROM calendar_answers
GROUP BY pId, phaseId
