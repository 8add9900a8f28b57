-- Report lag of each crash's first report, per county: count, median, maximum, late share.
WITH fr AS (
  SELECT * FROM crashes
  QUALIFY row_number() OVER (
    PARTITION BY CRASH_ID
    ORDER BY RPT_TS ASC, CRASH_TS ASC NULLS LAST, CNTY_ID DESC NULLS LAST,
             CRASH_SPEED_LIMIT DESC NULLS LAST, LATITUDE DESC NULLS LAST, LONGITUDE DESC NULLS LAST,
             CITY_NAME DESC NULLS LAST, WTHR_COND_ID DESC NULLS LAST, LIGHT_COND_ID DESC NULLS LAST) = 1
),
l AS (
  SELECT CNTY_ID, (epoch_us(RPT_TS) - epoch_us(CRASH_TS)) / 3600000000.0 AS lag
  FROM fr WHERE CRASH_TS IS NOT NULL
)
SELECT CNTY_ID, count(*) AS CRASHES, median(lag) AS MEDIAN_LAG_HOURS, max(lag) AS MAX_LAG_HOURS,
       count(*) FILTER (WHERE lag > 720) / count(*) AS LATE_SHARE
FROM l GROUP BY 1
