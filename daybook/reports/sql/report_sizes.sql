-- uses: repeated_phases, report_diary_rows
SELECT
    pId,
    'final_report_' || pId || '.html' AS output_name,
    18 AS n_metrics,
    count(date) AS n_diary_rows,
    coalesce(sum(n_note_chars), 0)::BIGINT AS n_note_chars
FROM (SELECT pId FROM report_roster EXCEPT SELECT pId FROM repeated_phases)
LEFT JOIN report_diary_rows USING (pId)
GROUP BY pId
