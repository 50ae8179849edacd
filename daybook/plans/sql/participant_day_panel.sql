-- uses: phase_calendar, day_ratings, day_activities, day_readings
SELECT
    pId, phaseId, date, phase_day,
    coalesce(surveys.n, 0) AS n_surveys,
    rating,
    coalesce(done.n, 0) AS n_activities,
    day_readings.pId IS NOT NULL AS worn,
    steps, sleep
FROM phase_calendar
LEFT JOIN (
    SELECT pId, date, count(DISTINCT surveyId) AS n FROM survey_responses GROUP BY ALL
) surveys USING (pId, date)
LEFT JOIN (SELECT pId, date, count(*) AS n FROM day_activities GROUP BY ALL) done USING (pId, date)
LEFT JOIN day_ratings USING (pId, date)
LEFT JOIN day_readings USING (pId, date)
