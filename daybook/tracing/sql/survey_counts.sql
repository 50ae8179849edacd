-- uses: both_diaries
SELECT
    pId, phaseId, count(*) AS n_surveys,
    count(has_morning) AS n_morning_surveys, count(has_evening) AS n_evening_surveys
FROM both_diaries
GROUP BY ALL
