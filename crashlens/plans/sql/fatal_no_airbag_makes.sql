-- Top 5 makes of cars whose driver died and whose airbag did not deploy, by distinct VINs.
WITH p AS (SELECT DISTINCT * FROM primary_person),
u AS (SELECT DISTINCT * FROM units),
pairs AS (
  SELECT u.VEH_MAKE_ID, u.VIN
  FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE strpos(p.PRSN_TYPE_ID, 'DRIVER') > 0 AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'
    AND p.DEATH_CNT = 1 AND strpos(u.VEH_BODY_STYL_ID, 'CAR') > 0
)
SELECT VEH_MAKE_ID, count(DISTINCT VIN) AS COUNT_VEHICLES
FROM pairs GROUP BY VEH_MAKE_ID
ORDER BY COUNT_VEHICLES DESC, VEH_MAKE_ID ASC NULLS FIRST
LIMIT 5
