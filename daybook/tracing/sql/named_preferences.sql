-- uses: tidy_catalog
SELECT activityId, participantPhaseId, name, name_copies
FROM user_activity_preferences
LEFT JOIN (
    SELECT activityId, name, count(*) AS name_copies
    FROM tidy_catalog
    GROUP BY ALL
) USING (activityId)
