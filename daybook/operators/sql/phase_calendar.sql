-- uses: phase_windows
SELECT pId, phaseId, startDate, endDate, startDate + n::INT AS date, n::INT + 1 AS phase_day
FROM (SELECT *, unnest(range(endDate - startDate)) AS n FROM phase_windows)
