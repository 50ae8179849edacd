-- uses: phase2_diary, repeated_phases, longest_streaks
SELECT
    pId,
    count(has_morning) AS n_morning_surveys,
    count(has_evening) AS n_evening_surveys,
    longest_streak_days,
    round_even(sum(goodness) * 10 / count(goodness), 0) / 10 AS avg_goodness,
    coalesce(sum(n_planned_activities), 0)::BIGINT AS n_planned_activities,
    coalesce(sum(n_completed_activities), 0)::BIGINT AS n_completed_activities,
    count(has_fitbit) AS days_with_fitbit,
    round_even(avg(steps), 0)::BIGINT AS average_steps,
    round_even(avg(sleep), 0)::BIGINT AS average_sleep
FROM (
    SELECT pId FROM report_roster EXCEPT SELECT pId FROM repeated_phases WHERE phaseId = 'PHASE_2'
)
LEFT JOIN phase2_diary USING (pId)
LEFT JOIN (FROM longest_streaks WHERE phaseId = 'PHASE_2') USING (pId)
GROUP BY pId, longest_streak_days
