-- uses: detail_roles
SELECT d.*, r.pId, r.date, r.sId
FROM detail_roles d
LEFT JOIN survey_responses r USING (surveyId)
