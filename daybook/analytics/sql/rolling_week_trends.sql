-- uses: daily_measures
SELECT
    d.pId, d.date,
    (count(past.rating) FILTER (d.date - past.date < 7))::INT AS n_rated,
    avg(past.rating) FILTER (d.date - past.date < 7) AS rating_7d,
    avg(past.steps) FILTER (d.date - past.date < 7) AS steps_7d,
    avg(past.sleep) FILTER (d.date - past.date < 7) AS sleep_7d,
    avg(past.rating) FILTER (d.date - past.date >= 7) AS previous_rating_7d
FROM daily_measures d
JOIN daily_measures past ON past.pId = d.pId AND d.date - past.date BETWEEN 0 AND 13
GROUP BY d.pId, d.date
