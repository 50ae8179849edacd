-- uses: metric_values
WITH captions (phase, position, variable, description) AS (
    VALUES
    (1, 1, 'n_surveys', 'Surveys completed'),
    (1, 2, 'longest_streak_days', 'Longest survey completion streak'),
    (1, 3, 'avg_goodness', 'Average goodness rating'),
    (1, 4, 'n_activities', 'Total activities logged'),
    (1, 5, 'n_distinct_activities', 'Unique activities logged'),
    (1, 6, 'avg_activity_score', 'Average activity rating'),
    (1, 7, 'days_with_fitbit', 'Days with valid Fitbit data'),
    (1, 8, 'average_steps', 'Average step count'),
    (1, 9, 'average_sleep', 'Average hours of sleep'),
    (2, 1, 'n_morning_surveys', 'Morning surveys completed'),
    (2, 2, 'n_evening_surveys', 'Evening surveys completed'),
    (2, 3, 'longest_streak_days', 'Longest survey completion streak'),
    (2, 4, 'avg_goodness', 'Average goodness rating'),
    (2, 5, 'n_planned_activities', 'Total activities planned'),
    (2, 6, 'n_completed_activities', 'Total activities completed'),
    (2, 7, 'days_with_fitbit', 'Days with valid Fitbit data'),
    (2, 8, 'average_steps', 'Average step count'),
    (2, 9, 'average_sleep', 'Average hours of sleep')
)
SELECT
    pId, phase, position, variable,
    coalesce(regexp_replace(format('{:,.1f}', if(value = 0, 0, value)), '\.0$', ''), 'N/A')
        AS value,
    description
FROM metric_values
JOIN captions USING (phase, variable)
