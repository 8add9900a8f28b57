-- Crashes with at least 10 distinct units, with their person rows and persons killed.
WITH p AS (SELECT DISTINCT * FROM primary_person),
b AS (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS N_UNITS FROM units GROUP BY 1
      HAVING count(DISTINCT UNIT_NBR) >= 10)
SELECT b.CRASH_ID, b.N_UNITS, count(p.CRASH_ID) AS N_PERSONS,
       count(p.CRASH_ID) FILTER (WHERE p.DEATH_CNT = 1) AS N_KILLED
FROM b LEFT JOIN p ON b.CRASH_ID = p.CRASH_ID
GROUP BY 1, 2
