-- uses: phase1_diary_table, phase2_diary_table
SELECT
    pId, 1 AS phase, day_no, date, length(concat(note)) AS n_note_chars,
    concat(
        day, '|', date, '|', goodness, '|', activities_1, '|', activities_2, '|', activities_3,
        '|', note, '|', steps, '|', sleep
    ) AS content
FROM phase1_diary_table
UNION ALL
SELECT
    pId, 2, day_no, date, length(concat(morning_plan, evening_note)),
    concat(
        day, '|', date, '|', goodness, '|', planned_activities, '|', completed_activities,
        '|', morning_plan, '|', evening_note, '|', steps, '|', sleep
    )
FROM phase2_diary_table
