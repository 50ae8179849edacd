-- uses: both_diaries
SELECT pId, phaseId, count(*) AS n_rows, count(has_fitbit) AS days_with_fitbit
FROM both_diaries
GROUP BY ALL
