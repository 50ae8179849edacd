SELECT DISTINCT left(participantPhaseId, -length('_PHASE_2')) AS pId, activityId
FROM user_activity_preferences
WHERE suffix(participantPhaseId, '_PHASE_2') AND activityId IS NOT NULL
