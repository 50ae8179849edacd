-- uses: phase1_summary, phase2_summary
SELECT pId, 1 AS phase, variable, value
FROM (SELECT pId, COLUMNS(* EXCLUDE (pId))::DOUBLE FROM phase1_summary)
UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (pId))))
UNION ALL
SELECT pId, 2 AS phase, variable, value
FROM (SELECT pId, COLUMNS(* EXCLUDE (pId))::DOUBLE FROM phase2_summary)
UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (pId))))
