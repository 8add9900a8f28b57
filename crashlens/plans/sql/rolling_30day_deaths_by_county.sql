-- Persons killed per county and crash day, and over the 30 days ending that day.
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
daily AS (
  SELECT CNTY_ID, CAST(CRASH_TS AS DATE) AS CRASH_DATE, CAST(coalesce(sum(killed.k), 0) AS BIGINT) AS KILLED_DAY
  FROM cur LEFT JOIN killed ON cur.CRASH_ID = killed.CRASH_ID
  WHERE CRASH_TS IS NOT NULL AND CNTY_ID IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.CNTY_ID, a.CRASH_DATE, a.KILLED_DAY, CAST(sum(b.KILLED_DAY) AS BIGINT) AS KILLED_30D
FROM daily a JOIN daily b ON a.CNTY_ID = b.CNTY_ID
  AND b.CRASH_DATE BETWEEN a.CRASH_DATE - INTERVAL 29 DAY AND a.CRASH_DATE
GROUP BY 1, 2, 3
