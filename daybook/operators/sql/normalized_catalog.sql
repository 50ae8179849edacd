SELECT source, activityId, lower(trim(name, ' ')) AS name
FROM (
    SELECT 'shared' AS source, * FROM activities
    UNION ALL BY NAME
    SELECT 'user' AS source, * FROM user_activities
)
WHERE trim(name, ' ') <> ''
