-- uses: day_ratings
WITH numbered AS (
    SELECT *, date - (row_number() OVER (PARTITION BY pId ORDER BY date))::INT AS run
    FROM day_ratings
    WHERE rating <= 3
),
spells AS (
    SELECT
        pId, min(date) AS start_date, max(date) AS end_date,
        count(*)::INT AS n_days, avg(rating) AS mean_rating
    FROM numbered
    GROUP BY pId, run
)
SELECT
    *,
    (
        SELECT min(date) FROM day_ratings r
        WHERE r.pId = spells.pId AND date > end_date AND rating > 3
    ) AS recovery_date
FROM spells
WHERE n_days >= 3
