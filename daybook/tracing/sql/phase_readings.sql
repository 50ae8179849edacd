-- uses: phase_calendar
SELECT * EXCLUDE (phase_day) FROM fitbit_data JOIN phase_calendar USING (pId, date)
