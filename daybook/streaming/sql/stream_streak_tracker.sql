-- uses: completion_streaks
SELECT
    pId, phaseId,
    sum(n_days)::INT AS n_complete_days,
    max(end_date) AS last_date,
    arg_max(n_days, end_date) AS latest_streak_days,
    max(n_days) AS longest_streak_days
FROM completion_streaks
GROUP BY pId, phaseId
