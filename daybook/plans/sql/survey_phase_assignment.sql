-- uses: due_surveys, phase_calendar
SELECT
    surveyId, pId, sId, date, phaseId, phase_day, dayname(date) AS day_of_week,
    nullif(goodnessScore, -1) AS goodness, note
FROM due_surveys
LEFT JOIN phase_calendar USING (pId, phaseId, date)
