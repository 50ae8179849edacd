WITH responses AS (FROM survey_responses SEMI JOIN report_roster USING (pId)),
details AS (FROM survey_response_details SEMI JOIN responses USING (surveyId)),
preferences AS (
    FROM user_activity_preferences
    WHERE participantPhaseId IN (SELECT pId || unnest(['_PHASE_1', '_PHASE_2']) FROM report_roster)
),
used AS (SELECT activityId FROM details UNION SELECT activityId FROM preferences)
SELECT
    'survey_responses' AS table_name,
    count(*) AS n_input,
    (SELECT count(*) FROM responses) AS n_kept
FROM survey_responses
UNION ALL
SELECT 'survey_response_details', count(*), (SELECT count(*) FROM details)
FROM survey_response_details
UNION ALL
SELECT 'fitbit_data', count(*), count(*) FILTER (pId IN (FROM report_roster)) FROM fitbit_data
UNION ALL
SELECT 'user_study_phases', count(*), count(*) FILTER (pId IN (FROM report_roster))
FROM user_study_phases
UNION ALL
SELECT 'activities', count(*), count(*) FROM activities
UNION ALL
SELECT 'user_activities', count(*), count(*) FILTER (activityId IN (FROM used)) FROM user_activities
UNION ALL
SELECT 'user_activity_preferences', count(*), (SELECT count(*) FROM preferences)
FROM user_activity_preferences
