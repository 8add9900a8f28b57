-- Person-unit pairs per body style and ejection code, with killed and incapacitated counts.
WITH p AS (SELECT DISTINCT * FROM primary_person),
u AS (SELECT DISTINCT * FROM units)
SELECT u.VEH_BODY_STYL_ID, p.PRSN_EJCT_ID, count(*) AS PERSONS,
       count(*) FILTER (WHERE p.DEATH_CNT = 1) AS KILLED,
       count(*) FILTER (WHERE p.PRSN_INJRY_SEV_ID = 'INCAPACITATING INJURY') AS INCAPACITATED,
       count(*) FILTER (WHERE p.DEATH_CNT = 1) / count(*) AS KILL_RATE
FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
GROUP BY 1, 2
