-- Crashes per county and date of their current report.
WITH cur AS (
  SELECT * FROM crashes
  QUALIFY row_number() OVER (
    PARTITION BY CRASH_ID
    ORDER BY RPT_TS DESC, CRASH_TS DESC NULLS LAST, CNTY_ID DESC NULLS LAST,
             CRASH_SPEED_LIMIT DESC NULLS LAST, LATITUDE DESC NULLS LAST, LONGITUDE DESC NULLS LAST,
             CITY_NAME DESC NULLS LAST, WTHR_COND_ID DESC NULLS LAST, LIGHT_COND_ID DESC NULLS LAST) = 1
)
SELECT CNTY_ID, CAST(CRASH_TS AS DATE) AS CRASH_DATE, count(*) AS CRASHES
FROM cur WHERE CRASH_TS IS NOT NULL GROUP BY 1, 2
