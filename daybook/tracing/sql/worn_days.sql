SELECT pId, date, count(*) AS n_worn
FROM fitbit_data
WHERE fitbitDataType = 'heartrate' AND value > 0 AND pId IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
