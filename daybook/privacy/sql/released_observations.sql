-- uses: phase_windows
WITH observations AS (
    SELECT pId, date, 'survey' AS source, sId AS kind, NULL AS activity, goodnessScore AS value
    FROM survey_responses
    UNION ALL
    SELECT pId, date, 'reading', fitbitDataType, NULL, value FROM fitbit_data
    UNION ALL
    SELECT
        pId, date, 'activity', sId,
        if(activityId IN (SELECT activityId FROM activities), activityId, 'other'), score
    FROM survey_response_details
    JOIN (SELECT DISTINCT surveyId, pId, date, sId FROM survey_responses) USING (surveyId)
)
SELECT pId, phaseId, (date - startDate + 1)::INT AS phase_day, source, kind, activity, value
FROM observations
JOIN phase_windows USING (pId)
SEMI JOIN report_roster USING (pId)
ANTI JOIN consent_withdrawals USING (pId)
WHERE startDate <= date AND date < endDate
