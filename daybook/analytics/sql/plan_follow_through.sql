-- uses: dated_details, calendar_answers
WITH outcomes AS (
    SELECT pId, date, activityId, bool_or(is_planned) AS planned, bool_or(is_completed) AS completed
    FROM dated_details
    JOIN calendar_answers USING (pId, date)
    WHERE phaseId = 'PHASE_2' AND complete AND activityId IS NOT NULL
    GROUP BY ALL
)
SELECT
    pId, activityId,
    count(*) FILTER (planned) AS n_planned,
    count(*) FILTER (planned AND completed) AS n_kept,
    count(*) FILTER (NOT planned) AS n_unplanned,
    n_kept / nullif(n_planned, 0) AS follow_through
FROM outcomes
WHERE planned OR completed
GROUP BY pId, activityId
