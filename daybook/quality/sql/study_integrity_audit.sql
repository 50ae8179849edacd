-- uses: tidy_catalog
WITH verdicts (check_name, is_bad) AS (
    SELECT 'detail_without_survey',
        NOT EXISTS (FROM survey_responses r WHERE r.surveyId = d.surveyId)
    FROM survey_response_details d
    UNION ALL
    SELECT 'detail_unknown_activity',
        NOT EXISTS (FROM tidy_catalog c WHERE c.activityId = d.activityId)
    FROM survey_response_details d
    UNION ALL
    SELECT 'detail_bad_score', score < -1 OR score > 10 FROM survey_response_details
    UNION ALL
    SELECT 'survey_repeated_id', count(surveyId) OVER (PARTITION BY surveyId) > 1
    FROM survey_responses
    UNION ALL
    SELECT 'survey_unknown_participant', NOT EXISTS (FROM user_study_phases p WHERE p.pId = r.pId)
    FROM survey_responses r
    UNION ALL
    SELECT 'reading_repeated',
        count(pId || date || fitbitDataType) OVER (PARTITION BY pId, date, fitbitDataType) > 1
    FROM fitbit_data
    UNION ALL
    SELECT 'reading_impossible', value < 0 OR (fitbitDataType = 'sleep' AND value > 24)
    FROM fitbit_data
    UNION ALL
    SELECT 'catalog_repeated_id', count(activityId) OVER (PARTITION BY activityId) > 1
    FROM tidy_catalog
    UNION ALL
    SELECT 'preference_unknown_activity',
        NOT EXISTS (FROM tidy_catalog c WHERE c.activityId = u.activityId)
    FROM user_activity_preferences u
    UNION ALL
    SELECT 'preference_unknown_phase',
        NOT EXISTS (FROM user_study_phases p WHERE p.pId || '_' || p.phaseId = participantPhaseId)
    FROM user_activity_preferences
),
checks (check_name) AS (
    VALUES
    ('detail_without_survey'), ('detail_unknown_activity'), ('detail_bad_score'),
    ('survey_repeated_id'), ('survey_unknown_participant'), ('reading_repeated'),
    ('reading_impossible'), ('catalog_repeated_id'), ('preference_unknown_activity'),
    ('preference_unknown_phase')
)
SELECT check_name, count(verdicts.check_name) AS n_rows, count(*) FILTER (is_bad) AS n_bad
FROM checks
LEFT JOIN verdicts USING (check_name)
GROUP BY checks.check_name
