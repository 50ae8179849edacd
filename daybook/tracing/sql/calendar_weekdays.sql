-- uses: phase_calendar
SELECT
    pId, phaseId, date, ['Mon', 'Tues', 'Weds', 'Thurs', 'Fri', 'Sat', 'Sun'][isodow(date)] AS day
FROM phase_calendar
