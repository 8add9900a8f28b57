-- Per year, counties ranked by fatal crashes (ties share a rank), top ten ranks.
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
),
c AS (
  SELECT CAST(year(CRASH_TS) AS INTEGER) AS CRASH_YEAR, CNTY_ID, count(*) AS FATAL_CRASHES
  FROM cur JOIN killed ON cur.CRASH_ID = killed.CRASH_ID
  WHERE CRASH_TS IS NOT NULL AND CNTY_ID IS NOT NULL
  GROUP BY 1, 2
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY CRASH_YEAR ORDER BY FATAL_CRASHES DESC) AS INTEGER) AS COUNTY_RANK FROM c)
SELECT * FROM r WHERE COUNTY_RANK <= 10
