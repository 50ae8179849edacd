-- uses: daily_values, day_ratings
SELECT
    v.pId, measure,
    (r.date - v.date)::INT AS lag_days,
    count(*) AS n_pairs,
    CASE
        WHEN min(value) = max(value) OR min(rating) = max(rating) THEN NULL
        WHEN abs(corr(value, rating)) < 1e-9 THEN 0
        ELSE corr(value, rating)
    END AS correlation
FROM daily_values v
JOIN day_ratings r ON r.pId = v.pId AND r.date - v.date IN (0, 1)
WHERE measure <> 'rating'
GROUP BY v.pId, measure, lag_days
HAVING count(*) >= 3
