-- uses: phase2_diary
SELECT DISTINCT pId, date, has_morning, has_evening, has_fitbit FROM phase2_diary
