-- uses: logged_activities, logged_lists
WITH bullets AS (
    SELECT pId, date, '-&nbsp;' || unnest(shown) AS bullet, generate_subscripts(shown, 1) AS place
    FROM logged_lists
),
placed AS (
    SELECT *, ntile(3) OVER (PARTITION BY pId, date ORDER BY place) AS chunk FROM bullets
),
cells AS (
    SELECT
        pId, date,
        concat(string_agg(bullet, '<br>' ORDER BY place) FILTER (chunk = 1)) AS activities_1,
        concat(string_agg(bullet, '<br>' ORDER BY place) FILTER (chunk = 2)) AS activities_2,
        concat(string_agg(bullet, '<br>' ORDER BY place) FILTER (chunk = 3)) AS activities_3
    FROM (
        FROM placed QUALIFY bullet != '-&nbsp;' OR count(*) OVER (PARTITION BY pId, date, chunk) > 1
    )
    GROUP BY pId, date
)
SELECT * EXCLUDE (logged) FROM logged_activities LEFT JOIN cells USING (pId, date)
