-- Yearly crashes per county with the previous year's count and the change in percent.
WITH cur AS (
  SELECT * FROM crashes
  QUALIFY row_number() OVER (
    PARTITION BY CRASH_ID
    ORDER BY RPT_TS DESC, CRASH_TS DESC NULLS LAST, CNTY_ID DESC NULLS LAST,
             CRASH_SPEED_LIMIT DESC NULLS LAST, LATITUDE DESC NULLS LAST, LONGITUDE DESC NULLS LAST,
             CITY_NAME DESC NULLS LAST, WTHR_COND_ID DESC NULLS LAST, LIGHT_COND_ID DESC NULLS LAST) = 1
),
y AS (
  SELECT CNTY_ID, CAST(year(CRASH_TS) AS INTEGER) AS CRASH_YEAR, count(*) AS CRASHES
  FROM cur WHERE CRASH_TS IS NOT NULL AND CNTY_ID IS NOT NULL GROUP BY 1, 2
)
SELECT a.CNTY_ID, a.CRASH_YEAR, a.CRASHES, b.CRASHES AS PREV_CRASHES,
       100.0 * (a.CRASHES - b.CRASHES) / b.CRASHES AS CHANGE_PCT
FROM y a LEFT JOIN y b ON a.CNTY_ID = b.CNTY_ID AND b.CRASH_YEAR = a.CRASH_YEAR - 1
