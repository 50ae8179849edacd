-- uses: dated_details
SELECT pId, list(DISTINCT activityId) AS activities
FROM dated_details
SEMI JOIN activities USING (activityId)
WHERE pId IS NOT NULL AND sId IN ('DAILY', 'EVENING')
GROUP BY pId
