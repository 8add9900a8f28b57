-- Top 5 makes by speeding charges on units with a licensed person, a top-10 colour and a
-- top-25 plate state; every unit-charge-person triple counts.
WITH u AS (SELECT DISTINCT * FROM units),
c AS (SELECT DISTINCT * FROM charges),
p AS (SELECT DISTINCT * FROM primary_person),
st AS (SELECT VEH_LIC_STATE_ID FROM u GROUP BY VEH_LIC_STATE_ID
       ORDER BY count(*) DESC, VEH_LIC_STATE_ID ASC NULLS FIRST LIMIT 25),
co AS (SELECT VEH_COLOR_ID FROM u GROUP BY VEH_COLOR_ID
       ORDER BY count(*) DESC, VEH_COLOR_ID ASC NULLS FIRST LIMIT 10)
SELECT u.VEH_MAKE_ID, count(*) AS total_offenses
FROM u
JOIN c ON u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR
JOIN p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
JOIN st ON u.VEH_LIC_STATE_ID = st.VEH_LIC_STATE_ID
JOIN co ON u.VEH_COLOR_ID = co.VEH_COLOR_ID
WHERE strpos(c.CHARGE, 'SPEED') > 0
  AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
GROUP BY u.VEH_MAKE_ID
ORDER BY total_offenses DESC, VEH_MAKE_ID ASC NULLS FIRST
LIMIT 5
