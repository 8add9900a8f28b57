-- Crash-unit keys present in only one of persons and units, with that table's rows.
WITH p AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS n FROM (SELECT DISTINCT * FROM primary_person)
           WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL GROUP BY 1, 2),
u AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS n FROM (SELECT DISTINCT * FROM units)
      WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL GROUP BY 1, 2)
SELECT p.CRASH_ID, p.UNIT_NBR, 'PERSON_ONLY' AS SIDE, p.n AS ROWS FROM p
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
UNION ALL
SELECT u.CRASH_ID, u.UNIT_NBR, 'UNIT_ONLY' AS SIDE, u.n AS ROWS FROM u
WHERE NOT EXISTS (SELECT 1 FROM p WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
