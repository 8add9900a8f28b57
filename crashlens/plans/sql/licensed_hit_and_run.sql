-- Distinct VINs of hit-and-run units whose driver holds a valid licence class.
WITH p AS (SELECT DISTINCT * FROM primary_person),
u AS (SELECT DISTINCT * FROM units)
SELECT count(DISTINCT u.VIN) AS NO_OF_VEHICLES
FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE strpos(p.PRSN_TYPE_ID, 'DRIVER') > 0
  AND p.DRVR_LIC_CLS_ID IN ('CLASS A', 'CLASS B', 'CLASS C', 'CLASS M',
                            'CLASS A AND M', 'CLASS B AND M', 'CLASS C AND M')
  AND u.VEH_HNR_FL = 'Y'
