-- The 10 commonest vehicle colours by de-duplicated units rows; null competes.
WITH u AS (SELECT DISTINCT * FROM units)
SELECT VEH_COLOR_ID, count(*) AS UNIT_ROWS FROM u GROUP BY VEH_COLOR_ID
ORDER BY UNIT_ROWS DESC, VEH_COLOR_ID ASC NULLS FIRST LIMIT 10
