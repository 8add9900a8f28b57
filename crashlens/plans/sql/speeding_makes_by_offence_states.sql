-- Top 5 makes by speeding charges of licensed drivers; states ranked by speeding charges.
WITH u AS (SELECT DISTINCT * FROM units),
c AS (SELECT DISTINCT * FROM charges),
p AS (SELECT DISTINCT * FROM primary_person),
pairs AS (
  SELECT u.* FROM u JOIN c ON u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR
  WHERE strpos(c.CHARGE, 'SPEED') > 0
),
st AS (SELECT VEH_LIC_STATE_ID FROM pairs WHERE VEH_LIC_STATE_ID IS NOT NULL
       GROUP BY VEH_LIC_STATE_ID ORDER BY count(*) DESC, VEH_LIC_STATE_ID ASC LIMIT 25),
co AS (SELECT VEH_COLOR_ID FROM u WHERE VEH_COLOR_ID IS NOT NULL
       GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10)
SELECT VEH_MAKE_ID, count(*) AS total_offenses
FROM pairs
WHERE VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM st)
  AND VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM co)
  AND EXISTS (SELECT 1 FROM p WHERE p.CRASH_ID = pairs.CRASH_ID AND p.UNIT_NBR = pairs.UNIT_NBR
              AND strpos(p.PRSN_TYPE_ID, 'DRIVER') > 0
              AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))
GROUP BY VEH_MAKE_ID
ORDER BY total_offenses DESC, VEH_MAKE_ID ASC NULLS FIRST
LIMIT 5
