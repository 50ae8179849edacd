-- uses: phase2_diary, role_lists
WITH cells AS (
    SELECT
        pId, date, role,
        array_to_string(list_transform(shown, lambda name: '-&nbsp;' || name), '<br>') AS bullets
    FROM role_lists
)
SELECT
    pId,
    (dense_rank() OVER (PARTITION BY pId ORDER BY date))::INT AS day_no,
    ['Mon', 'Tues', 'Weds', 'Thurs', 'Fri', 'Sat', 'Sun'][isodow(date)] AS day,
    date, goodness,
    planned.bullets AS planned_activities, completed.bullets AS completed_activities,
    morning_plan, evening_note,
    format('{:,}', round_even(steps, 0)::BIGINT) AS steps,
    format('{:,}', round_even(sleep, 0)::BIGINT) AS sleep
FROM phase2_diary
LEFT JOIN (FROM cells WHERE role = 'is_planned') planned USING (pId, date)
LEFT JOIN (FROM cells WHERE role = 'is_completed') completed USING (pId, date)
