-- Units and units with a killed person by vehicle age in years at the crash.
WITH cur AS (
  SELECT * FROM crashes
  QUALIFY row_number() OVER (
    PARTITION BY CRASH_ID
    ORDER BY RPT_TS DESC, CRASH_TS DESC NULLS LAST, CNTY_ID DESC NULLS LAST,
             CRASH_SPEED_LIMIT DESC NULLS LAST, LATITUDE DESC NULLS LAST, LONGITUDE DESC NULLS LAST,
             CITY_NAME DESC NULLS LAST, WTHR_COND_ID DESC NULLS LAST, LIGHT_COND_ID DESC NULLS LAST) = 1
),
u AS (SELECT DISTINCT * FROM units),
f AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM primary_person WHERE DEATH_CNT = 1),
a AS (
  SELECT u.CRASH_ID, u.UNIT_NBR, CAST(year(cur.CRASH_TS) - u.VEH_MOD_YEAR AS INTEGER) AS VEH_AGE
  FROM u JOIN cur ON u.CRASH_ID = cur.CRASH_ID
  WHERE cur.CRASH_TS IS NOT NULL AND u.VEH_MOD_YEAR IS NOT NULL
)
SELECT VEH_AGE, count(*) AS UNITS, count(f.CRASH_ID) AS FATAL_UNITS, count(f.CRASH_ID) / count(*) AS SHARE
FROM a LEFT JOIN f ON a.CRASH_ID = f.CRASH_ID AND a.UNIT_NBR = f.UNIT_NBR
WHERE VEH_AGE BETWEEN 0 AND 40
GROUP BY 1
