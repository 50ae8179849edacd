SELECT
    pId, date,
    max(value) FILTER (fitbitDataType = 'steps') AS steps,
    max(value) FILTER (fitbitDataType = 'sleep') AS sleep
FROM fitbit_data
WHERE pId IS NOT NULL AND date IS NOT NULL
GROUP BY pId, date
HAVING bool_or(fitbitDataType = 'heartrate' AND value > 0)
