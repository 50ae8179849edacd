-- uses: completion_streaks
SELECT pId, phaseId, max(n_days)::BIGINT AS longest_streak_days FROM completion_streaks GROUP BY ALL
