SELECT surveyId, note, upper(left(trim(note, ' '), 1)) || substr(trim(note, ' '), 2) AS shown
FROM survey_responses
