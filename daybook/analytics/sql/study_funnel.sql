-- uses: phase_windows, phase_surveys, phase_preferences
WITH participants AS (
    SELECT
        date_trunc('month', startDate)::DATE AS start_month,
        pId IN (SELECT pId FROM phase_surveys WHERE phaseId = 'PHASE_1') AS began,
        pId IN (SELECT pId FROM phase_preferences) AS chose,
        pId IN (SELECT pId FROM phase_surveys WHERE phaseId = 'PHASE_2') AS went_on,
        pId IN (
            SELECT pId FROM phase_surveys WHERE phaseId = 'PHASE_2' AND endDate - date <= 7
        ) AS finished
    FROM phase_windows
    WHERE phaseId = 'PHASE_1'
)
SELECT
    start_month,
    count(*) AS n_enrolled,
    count(*) FILTER (began) AS n_answered_phase1,
    count(*) FILTER (began AND chose) AS n_chose,
    count(*) FILTER (began AND chose AND went_on) AS n_answered_phase2,
    count(*) FILTER (began AND chose AND went_on AND finished) AS n_finished
FROM participants
GROUP BY start_month
