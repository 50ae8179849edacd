-- uses: phase1_diary, logged_lists
WITH cut AS (
    SELECT
        pId, date,
        list_transform(shown, lambda name: '-&nbsp;' || name) AS bullets,
        (len(shown) + 2) // 3 AS first_end,
        (len(shown) + 2) // 3 + (len(shown) + 1) // 3 AS second_end
    FROM logged_lists
)
SELECT
    pId,
    (dense_rank() OVER (PARTITION BY pId ORDER BY date))::INT AS day_no,
    ['Mon', 'Tues', 'Weds', 'Thurs', 'Fri', 'Sat', 'Sun'][isodow(date)] AS day,
    date, goodness,
    regexp_replace(array_to_string(bullets[:first_end], '<br>'), '^-&nbsp;$', '')
        AS activities_1,
    regexp_replace(array_to_string(bullets[first_end + 1:second_end], '<br>'), '^-&nbsp;$', '')
        AS activities_2,
    regexp_replace(array_to_string(bullets[second_end + 1:], '<br>'), '^-&nbsp;$', '')
        AS activities_3,
    note,
    format('{:,}', round_even(steps, 0)::BIGINT) AS steps,
    format('{:,}', round_even(sleep, 0)::BIGINT) AS sleep
FROM phase1_diary
LEFT JOIN cut USING (pId, date)
