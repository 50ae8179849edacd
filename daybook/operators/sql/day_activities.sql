-- uses: dated_details
SELECT DISTINCT pId, date, activityId
FROM dated_details
WHERE sId IN ('DAILY', 'EVENING')
    AND pId IS NOT NULL AND date IS NOT NULL AND activityId IS NOT NULL
