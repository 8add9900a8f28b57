-- Every version of each crash report, with its number and the time of the next version.
WITH versions AS (
  SELECT * FROM crashes
  QUALIFY row_number() OVER (
    PARTITION BY CRASH_ID, RPT_TS
    ORDER BY CRASH_TS DESC NULLS LAST, CNTY_ID DESC NULLS LAST, CRASH_SPEED_LIMIT DESC NULLS LAST, LATITUDE DESC NULLS LAST,
             LONGITUDE DESC NULLS LAST, CITY_NAME DESC NULLS LAST, WTHR_COND_ID DESC NULLS LAST, LIGHT_COND_ID DESC NULLS LAST) = 1)
SELECT *, row_number() OVER crash AS VERSION_NBR, lead(RPT_TS) OVER crash AS VALID_TO
FROM versions WINDOW crash AS (PARTITION BY CRASH_ID ORDER BY RPT_TS)
