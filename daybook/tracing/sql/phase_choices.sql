SELECT DISTINCT
    left(participantPhaseId, -8) AS pId, activityId, right(participantPhaseId, 7) AS phaseId
FROM user_activity_preferences
WHERE right(participantPhaseId, 8) IN ('_PHASE_1', '_PHASE_2') AND activityId IS NOT NULL
