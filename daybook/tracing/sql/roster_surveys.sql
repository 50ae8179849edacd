SELECT * FROM survey_responses WHERE pId IN (SELECT pId FROM report_roster)
