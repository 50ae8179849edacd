-- uses: answered_day_counts
SELECT pId, phaseId, date, (rank() OVER (PARTITION BY pId, phaseId ORDER BY date))::INT AS day_no
FROM answered_day_counts
ORDER BY pId, phaseId, date
