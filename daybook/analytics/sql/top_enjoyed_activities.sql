-- uses: phase_surveys, phase_preferences
WITH scores AS (
    SELECT pId, activityId, count(*) AS n_ratings, sum(score) / count(*) AS mean_score
    FROM survey_response_details
    JOIN (SELECT DISTINCT surveyId, pId FROM phase_surveys WHERE sId = 'DAILY') USING (surveyId)
    WHERE activityId IS NOT NULL AND score BETWEEN 0 AND 10
    GROUP BY ALL
)
SELECT
    pId,
    (row_number() OVER (PARTITION BY pId ORDER BY mean_score DESC, n_ratings DESC, activityId))::INT
        AS rank,
    activityId, n_ratings, mean_score,
    phase_preferences.pId IS NOT NULL AS chosen
FROM scores
LEFT JOIN phase_preferences USING (pId, activityId)
QUALIFY rank <= 5
