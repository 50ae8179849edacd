-- uses: both_diaries
SELECT
    pId, phaseId, count(steps) AS steps_count, count(sleep) AS sleep_count,
    round_even(avg(steps), 0)::BIGINT AS average_steps,
    round_even(avg(sleep), 0)::BIGINT AS average_sleep
FROM both_diaries
GROUP BY ALL
