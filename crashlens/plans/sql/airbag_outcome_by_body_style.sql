-- Driver-unit pairs per body style and airbag outcome, drivers killed and kill rate.
WITH p AS (SELECT DISTINCT * FROM primary_person),
u AS (SELECT DISTINCT * FROM units)
SELECT u.VEH_BODY_STYL_ID, p.PRSN_AIRBAG_ID, count(*) AS DRIVERS,
       count(*) FILTER (WHERE p.DEATH_CNT = 1) AS KILLED,
       count(*) FILTER (WHERE p.DEATH_CNT = 1) / count(*) AS KILL_RATE
FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE strpos(p.PRSN_TYPE_ID, 'DRIVER') > 0
GROUP BY 1, 2
