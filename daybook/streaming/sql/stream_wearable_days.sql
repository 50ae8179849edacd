-- uses: day_readings
SELECT pId, date, steps, sleep, max(receivedAt) AS last_received
FROM day_readings
JOIN fitbit_data USING (pId, date)
WHERE fitbitDataType IN ('heartrate', 'steps', 'sleep')
GROUP BY ALL
