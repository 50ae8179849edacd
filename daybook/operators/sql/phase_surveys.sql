-- uses: due_surveys, phase_calendar
SELECT * FROM due_surveys JOIN phase_calendar USING (pId, phaseId, date)
