-- uses: daily_measures
SELECT
    pId,
    ['Mon', 'Tues', 'Weds', 'Thurs', 'Fri', 'Sat', 'Sun'][isodow(date)] AS day,
    count(*) AS n_days,
    avg(rating) AS mean_rating, avg(steps) AS mean_steps, avg(sleep) AS mean_sleep
FROM daily_measures
GROUP BY ALL
