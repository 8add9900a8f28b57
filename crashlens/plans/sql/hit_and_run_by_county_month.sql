-- Monthly share of crashes per county with a hit-and-run unit, from current reports.
WITH cur AS (
  SELECT * FROM crashes
  QUALIFY row_number() OVER (
    PARTITION BY CRASH_ID
    ORDER BY RPT_TS DESC, CRASH_TS DESC NULLS LAST, CNTY_ID DESC NULLS LAST,
             CRASH_SPEED_LIMIT DESC NULLS LAST, LATITUDE DESC NULLS LAST, LONGITUDE DESC NULLS LAST,
             CITY_NAME DESC NULLS LAST, WTHR_COND_ID DESC NULLS LAST, LIGHT_COND_ID DESC NULLS LAST) = 1
),
h AS (SELECT DISTINCT CRASH_ID FROM units WHERE VEH_HNR_FL = 'Y')
SELECT CNTY_ID, CAST(year(CRASH_TS) AS INTEGER) AS CRASH_YEAR, CAST(month(CRASH_TS) AS INTEGER) AS CRASH_MONTH,
       count(*) AS CRASHES, count(h.CRASH_ID) AS HNR_CRASHES,
       count(h.CRASH_ID) / count(*) AS HNR_SHARE
FROM cur LEFT JOIN h ON cur.CRASH_ID = h.CRASH_ID
WHERE CRASH_TS IS NOT NULL
GROUP BY 1, 2, 3
