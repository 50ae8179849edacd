-- uses: wearable_rows, phase_calendar
SELECT pId, phaseId, date, steps, sleep FROM wearable_rows JOIN phase_calendar USING (pId, date)
