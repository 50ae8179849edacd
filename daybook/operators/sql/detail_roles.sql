SELECT
    *,
    coalesce(regexp_matches(surveyId, '(?s).MORNING.'), false) AS is_planned,
    coalesce(regexp_matches(surveyId, '(?s).EVENING.'), false) AS is_completed
FROM survey_response_details
