-- uses: phase1_diary, phase1_activity_stats, longest_streaks
SELECT
    pId,
    count(date) AS n_surveys,
    longest_streak_days,
    round_even(sum(goodness) * 10 / count(goodness), 0) / 10 AS avg_goodness,
    n_activities, n_distinct_activities, avg_activity_score,
    count(has_fitbit) AS days_with_fitbit,
    round_even(avg(steps), 0)::BIGINT AS average_steps,
    round_even(avg(sleep), 0)::BIGINT AS average_sleep
FROM phase1_activity_stats
LEFT JOIN phase1_diary USING (pId)
LEFT JOIN (FROM longest_streaks WHERE phaseId = 'PHASE_1') USING (pId)
GROUP BY ALL
