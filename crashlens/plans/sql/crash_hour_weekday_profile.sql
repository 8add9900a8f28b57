-- Crashes and fatal crashes by ISO weekday and hour, from current reports.
WITH cur AS (
  SELECT * FROM crashes
  QUALIFY row_number() OVER (
    PARTITION BY CRASH_ID
    ORDER BY RPT_TS DESC, CRASH_TS DESC NULLS LAST, CNTY_ID DESC NULLS LAST,
             CRASH_SPEED_LIMIT DESC NULLS LAST, LATITUDE DESC NULLS LAST, LONGITUDE DESC NULLS LAST,
             CITY_NAME DESC NULLS LAST, WTHR_COND_ID DESC NULLS LAST, LIGHT_COND_ID DESC NULLS LAST) = 1
),
killed AS (
  SELECT CRASH_ID, count(*) AS k FROM (SELECT DISTINCT * FROM primary_person WHERE DEATH_CNT = 1)
  GROUP BY CRASH_ID
)
SELECT CAST(isodow(CRASH_TS) AS INTEGER) AS WEEKDAY, CAST(hour(CRASH_TS) AS INTEGER) AS HOUR,
       count(*) AS CRASHES, count(killed.k) AS FATAL_CRASHES
FROM cur LEFT JOIN killed ON cur.CRASH_ID = killed.CRASH_ID
WHERE CRASH_TS IS NOT NULL
GROUP BY 1, 2
