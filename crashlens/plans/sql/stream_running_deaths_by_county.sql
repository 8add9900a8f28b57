-- Distinct killed person rows per county of their crash's current report.
WITH cur AS (
  SELECT * FROM crashes
  QUALIFY row_number() OVER (
    PARTITION BY CRASH_ID
    ORDER BY RPT_TS DESC, CRASH_TS DESC NULLS LAST, CNTY_ID DESC NULLS LAST,
             CRASH_SPEED_LIMIT DESC NULLS LAST, LATITUDE DESC NULLS LAST, LONGITUDE DESC NULLS LAST,
             CITY_NAME DESC NULLS LAST, WTHR_COND_ID DESC NULLS LAST, LIGHT_COND_ID DESC NULLS LAST) = 1
),
k AS (SELECT DISTINCT * FROM primary_person WHERE DEATH_CNT = 1)
SELECT cur.CNTY_ID, count(*) AS KILLED
FROM k LEFT JOIN cur ON k.CRASH_ID = cur.CRASH_ID
GROUP BY 1
