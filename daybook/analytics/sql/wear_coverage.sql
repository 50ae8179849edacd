-- uses: calendar_answers
WITH days AS (
    SELECT
        pId, phaseId, date, answered,
        count(*) FILTER (fitbitDataType = 'heartrate' AND value > 0) > 0 AS worn,
        count(value) FILTER (fitbitDataType = 'sleep') > 0 AS slept,
        count(*) FILTER (fitbitDataType = 'steps' AND value > 0) > 0 AS walked
    FROM calendar_answers
    LEFT JOIN fitbit_data USING (pId, date)
    GROUP BY ALL
)
SELECT
    pId, phaseId,
    count(*)::INT AS n_days,
    (count(*) FILTER (worn))::INT AS n_worn,
    (count(*) FILTER (worn AND NOT answered))::INT AS n_worn_unsurveyed,
    (count(*) FILTER (worn AND NOT slept))::INT AS n_worn_without_sleep,
    (count(*) FILTER (walked AND NOT worn))::INT AS n_unworn_with_steps,
    count(*) FILTER (worn) / count(*) AS wear_rate
FROM days
GROUP BY pId, phaseId
