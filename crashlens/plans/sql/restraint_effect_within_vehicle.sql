-- Mantel-Haenszel risk ratio of death, each restraint against NONE in the same vehicle.
WITH people AS (
  SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, CASE WHEN count(*) FILTER (WHERE DEATH_CNT = 1) > 0 THEN 1 ELSE 0 END AS dead
  FROM primary_person GROUP BY ALL),
worn AS (
  SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, any_value(PRSN_REST_ID) AS rest
  FROM restraint_use WHERE PRSN_REST_ID IS NOT NULL
  GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR HAVING count(DISTINCT PRSN_REST_ID) = 1),
seated AS (SELECT * FROM people JOIN worn USING (CRASH_ID, UNIT_NBR, PRSN_NBR)),
vehicles AS (
  SELECT r.rest, r.CRASH_ID, r.UNIT_NBR,
         (SELECT count(*) FROM seated s WHERE s.CRASH_ID = r.CRASH_ID AND s.UNIT_NBR = r.UNIT_NBR AND s.rest = r.rest) AS n,
         (SELECT sum(dead) FROM seated s WHERE s.CRASH_ID = r.CRASH_ID AND s.UNIT_NBR = r.UNIT_NBR AND s.rest = r.rest) AS x,
         (SELECT count(*) FROM seated s WHERE s.CRASH_ID = r.CRASH_ID AND s.UNIT_NBR = r.UNIT_NBR AND s.rest = 'NONE') AS m,
         (SELECT sum(dead) FROM seated s WHERE s.CRASH_ID = r.CRASH_ID AND s.UNIT_NBR = r.UNIT_NBR AND s.rest = 'NONE') AS y
  FROM (SELECT DISTINCT rest, CRASH_ID, UNIT_NBR FROM seated WHERE rest <> 'NONE') r)
SELECT rest AS PRSN_REST_ID, count(*) AS VEHICLES, sum(x)::BIGINT AS KILLED, sum(y)::BIGINT AS KILLED_UNRESTRAINED,
       sum(x * m / (n + m)) / nullif(sum(y * n / (n + m)), 0) AS RISK_RATIO
FROM vehicles WHERE m > 0 GROUP BY rest
