-- The 25 commonest vehicle licence states by de-duplicated units rows; null competes.
WITH u AS (SELECT DISTINCT * FROM units)
SELECT VEH_LIC_STATE_ID, count(*) AS UNIT_ROWS FROM u GROUP BY VEH_LIC_STATE_ID
ORDER BY UNIT_ROWS DESC, VEH_LIC_STATE_ID ASC NULLS FIRST LIMIT 25
