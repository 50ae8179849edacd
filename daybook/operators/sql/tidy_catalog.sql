SELECT source, activityId, upper(left(trim(name, ' '), 1)) || substr(trim(name, ' '), 2) AS name
FROM (
    SELECT 'shared' AS source, * FROM activities
    UNION ALL BY NAME
    SELECT 'user' AS source, * FROM user_activities
)
