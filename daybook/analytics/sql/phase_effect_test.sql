-- uses: phase_change
SELECT
    measure,
    count(*) AS n_participants,
    count(*) FILTER (change > 0) AS n_increased,
    avg(change) AS mean_change,
    stddev_samp(change) AS sd_change,
    if(min(change) < max(change), mean_change / sd_change, NULL) AS effect_size,
    effect_size * sqrt(n_participants) AS t_statistic
FROM phase_change
GROUP BY measure
