-- uses: role_lists, phase_calendar
SELECT
    pId, date,
    max(array_to_string(names, ', ')) FILTER (role = 'is_planned') AS planned,
    max(array_to_string(names, ', ')) FILTER (role = 'is_completed') AS completed,
    max(n_names::INT) FILTER (role = 'is_planned') AS n_planned,
    max(n_names::INT) FILTER (role = 'is_completed') AS n_completed
FROM role_lists
JOIN phase_calendar USING (pId, date)
WHERE phaseId = 'PHASE_2'
GROUP BY pId, date
