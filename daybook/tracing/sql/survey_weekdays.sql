SELECT surveyId, date, dayname(date) AS day_of_week FROM survey_responses
