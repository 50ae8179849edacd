-- uses: cohort_reports, value_boxes, report_diary_rows
SELECT pId, section, 1 AS position, content
FROM cohort_reports UNPIVOT INCLUDE NULLS (content FOR section IN (title, selected_activities))
UNION ALL
SELECT pId, 'phase' || phase || '_metrics', position, description || ': ' || value
FROM value_boxes SEMI JOIN cohort_reports USING (pId)
UNION ALL
SELECT pId, 'phase' || phase || '_diary', day_no, content
FROM report_diary_rows SEMI JOIN cohort_reports USING (pId)
