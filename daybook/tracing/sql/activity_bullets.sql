-- uses: role_lists, phase_calendar
SELECT
    pId, date,
    max(bullets) FILTER (role = 'is_planned') AS planned_activities,
    max(bullets) FILTER (role = 'is_completed') AS completed_activities
FROM (SELECT *, '-&nbsp;' || array_to_string(shown, '<br>-&nbsp;') AS bullets FROM role_lists)
JOIN phase_calendar USING (pId, date)
WHERE phaseId = 'PHASE_2'
GROUP BY pId, date
