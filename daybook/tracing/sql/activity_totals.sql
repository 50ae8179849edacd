-- uses: phase2_diary
SELECT
    pId,
    coalesce(sum(n_planned_activities), 0)::BIGINT AS n_planned_activities,
    coalesce(sum(n_completed_activities), 0)::BIGINT AS n_completed_activities
FROM phase2_diary
GROUP BY pId
