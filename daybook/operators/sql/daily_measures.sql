-- uses: day_ratings, day_readings
SELECT pId, date, rating, steps, sleep
FROM day_ratings
FULL JOIN day_readings USING (pId, date)
WHERE coalesce(rating, steps, sleep) IS NOT NULL
