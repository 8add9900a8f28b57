-- Share of crashes per crash month whose first report arrived over 720 hours late.
WITH fr AS (
  SELECT * FROM crashes
  QUALIFY row_number() OVER (
    PARTITION BY CRASH_ID
    ORDER BY RPT_TS ASC, CRASH_TS ASC NULLS LAST, CNTY_ID DESC NULLS LAST,
             CRASH_SPEED_LIMIT DESC NULLS LAST, LATITUDE DESC NULLS LAST, LONGITUDE DESC NULLS LAST,
             CITY_NAME DESC NULLS LAST, WTHR_COND_ID DESC NULLS LAST, LIGHT_COND_ID DESC NULLS LAST) = 1
),
l AS (
  SELECT CRASH_TS, (epoch_us(RPT_TS) - epoch_us(CRASH_TS)) / 3600000000.0 AS lag
  FROM fr WHERE CRASH_TS IS NOT NULL
)
SELECT CAST(year(CRASH_TS) AS INTEGER) AS CRASH_YEAR, CAST(month(CRASH_TS) AS INTEGER) AS CRASH_MONTH,
       count(*) AS CRASHES, count(*) FILTER (WHERE lag > 720) AS LATE_CRASHES,
       count(*) FILTER (WHERE lag > 720) / count(*) AS LATE_SHARE
FROM l GROUP BY 1, 2
