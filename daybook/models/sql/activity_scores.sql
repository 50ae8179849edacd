SELECT pId, activityId, count(*) AS n_ratings, sum(score) / count(*) AS mean_score
FROM survey_response_details
JOIN (SELECT DISTINCT surveyId, pId FROM survey_responses) USING (surveyId)
WHERE pId IS NOT NULL AND activityId IS NOT NULL AND score BETWEEN 0 AND 10
GROUP BY ALL
