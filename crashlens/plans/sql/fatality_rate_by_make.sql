-- Person-unit pairs, pairs with a killed person and the kill rate per make.
WITH p AS (SELECT DISTINCT * FROM primary_person),
u AS (SELECT DISTINCT * FROM units)
SELECT u.VEH_MAKE_ID, count(*) AS PERSONS, count(*) FILTER (WHERE p.DEATH_CNT = 1) AS KILLED,
       count(*) FILTER (WHERE p.DEATH_CNT = 1) / count(*) AS KILL_RATE
FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
GROUP BY 1
