SELECT worn.pId, worn.date, steps.value AS steps, sleep.value AS sleep, 1 AS has_fitbit
FROM (FROM fitbit_data WHERE fitbitDataType = 'heartrate' AND value > 0) worn
LEFT JOIN (FROM fitbit_data WHERE fitbitDataType = 'steps') steps USING (pId, date)
LEFT JOIN (FROM fitbit_data WHERE fitbitDataType = 'sleep') sleep USING (pId, date)
