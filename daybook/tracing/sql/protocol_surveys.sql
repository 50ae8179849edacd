SELECT * FROM survey_responses WHERE sId IN ('DAILY', 'MORNING', 'EVENING')
