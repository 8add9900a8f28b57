-- Units citing each normalised contributing factor, and those with a killed person.
WITH u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID FROM units),
f AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, upper(trim(regexp_replace(x, '\s+', ' ', 'g'))) AS FACTOR
  FROM (SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_1_ID AS x FROM u
        UNION ALL SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_2_ID FROM u)
  WHERE x IS NOT NULL
),
k AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM primary_person WHERE DEATH_CNT = 1)
SELECT FACTOR, count(*) AS UNITS, count(k.CRASH_ID) AS FATAL_UNITS, count(k.CRASH_ID) / count(*) AS FATAL_SHARE
FROM f LEFT JOIN k ON f.CRASH_ID = k.CRASH_ID AND f.UNIT_NBR = k.UNIT_NBR
WHERE FACTOR <> ''
GROUP BY 1
