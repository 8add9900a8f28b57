-- Speeding charges (any case) paired with unit rows, per plate state, and units charged.
WITH c AS (SELECT DISTINCT * FROM charges),
u AS (SELECT DISTINCT * FROM units)
SELECT u.VEH_LIC_STATE_ID, count(*) AS SPEEDING_CHARGES,
       count(DISTINCT (u.CRASH_ID, u.UNIT_NBR)) AS UNITS_CHARGED
FROM c JOIN u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
WHERE strpos(upper(c.CHARGE), 'SPEED') > 0
GROUP BY 1
