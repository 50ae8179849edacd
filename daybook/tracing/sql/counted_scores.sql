SELECT *, nullif(score, -1) AS counted_score FROM survey_response_details
