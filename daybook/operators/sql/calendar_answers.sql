-- uses: due_surveys, phase_calendar
SELECT
    pId, phaseId, startDate, endDate, date, phase_day,
    count(sId) > 0 AS answered,
    count(DISTINCT sId) = if(phaseId = 'PHASE_1', 1, 2) AS complete
FROM phase_calendar
LEFT JOIN due_surveys USING (pId, phaseId, date)
GROUP BY pId, phaseId, startDate, endDate, date, phase_day
