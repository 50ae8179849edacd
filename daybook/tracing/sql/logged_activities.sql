-- uses: dated_details, phase_calendar, logged_lists
SELECT DISTINCT pId, date, array_to_string(names, ',  ') AS logged
FROM dated_details
JOIN phase_calendar USING (pId, date)
LEFT JOIN logged_lists USING (pId, date)
WHERE phaseId = 'PHASE_1'
