-- uses: phase2_diary_table
SELECT *
FROM (SELECT * EXCLUDE (day_no) FROM phase2_diary_table) AS headed (
    pId, "Day", "Date", "Goodness", "Planned activities", "Completed activities",
    "Morning plan", "Evening note", "Steps", "Sleep"
)
