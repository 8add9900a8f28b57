-- Driver-unit pairs per plate state and the share whose licence type or class is UNLICENSED.
WITH p AS (SELECT DISTINCT * FROM primary_person),
u AS (SELECT DISTINCT * FROM units),
d AS (
  SELECT u.VEH_LIC_STATE_ID,
         coalesce(p.DRVR_LIC_TYPE_ID = 'UNLICENSED' OR p.DRVR_LIC_CLS_ID = 'UNLICENSED', false) AS unl
  FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE strpos(p.PRSN_TYPE_ID, 'DRIVER') > 0
)
SELECT VEH_LIC_STATE_ID, count(*) AS DRIVERS, count(*) FILTER (WHERE unl) AS UNLICENSED,
       count(*) FILTER (WHERE unl) / count(*) AS SHARE
FROM d GROUP BY 1
