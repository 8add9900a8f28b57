-- For crashes with two or more distinct reports, how often the current report differs
-- from the first one in each field.
WITH d AS (SELECT DISTINCT * FROM crashes),
r AS (SELECT * FROM d WHERE CRASH_ID IN (SELECT CRASH_ID FROM d GROUP BY 1 HAVING count(*) >= 2)),
fr AS (
  SELECT * FROM r
  QUALIFY row_number() OVER (
    PARTITION BY CRASH_ID
    ORDER BY RPT_TS ASC, CRASH_TS ASC NULLS LAST, CNTY_ID DESC NULLS LAST,
             CRASH_SPEED_LIMIT DESC NULLS LAST, LATITUDE DESC NULLS LAST, LONGITUDE DESC NULLS LAST,
             CITY_NAME DESC NULLS LAST, WTHR_COND_ID DESC NULLS LAST, LIGHT_COND_ID DESC NULLS LAST) = 1
),
cur AS (
  SELECT * FROM r
  QUALIFY row_number() OVER (
    PARTITION BY CRASH_ID
    ORDER BY RPT_TS DESC, CRASH_TS DESC NULLS LAST, CNTY_ID DESC NULLS LAST,
             CRASH_SPEED_LIMIT DESC NULLS LAST, LATITUDE DESC NULLS LAST, LONGITUDE DESC NULLS LAST,
             CITY_NAME DESC NULLS LAST, WTHR_COND_ID DESC NULLS LAST, LIGHT_COND_ID DESC NULLS LAST) = 1
),
p AS (SELECT fr.*, cur.CRASH_TS AS c_ts, cur.CNTY_ID AS c_cnty, cur.CITY_NAME AS c_city,
             cur.LATITUDE AS c_lat, cur.LONGITUDE AS c_lon, cur.CRASH_SPEED_LIMIT AS c_speed,
             cur.WTHR_COND_ID AS c_wthr, cur.LIGHT_COND_ID AS c_light
      FROM fr JOIN cur USING (CRASH_ID)),
n AS (SELECT count(*) AS total FROM p),
c AS (
  SELECT 1 AS o, 'CRASH_TS' AS FIELD, count(*) FILTER (WHERE CRASH_TS IS DISTINCT FROM c_ts) AS CHANGED FROM p
  UNION ALL SELECT 2, 'CNTY_ID', count(*) FILTER (WHERE CNTY_ID IS DISTINCT FROM c_cnty) FROM p
  UNION ALL SELECT 3, 'CITY_NAME', count(*) FILTER (WHERE CITY_NAME IS DISTINCT FROM c_city) FROM p
  UNION ALL SELECT 4, 'LATITUDE', count(*) FILTER (WHERE LATITUDE IS DISTINCT FROM c_lat) FROM p
  UNION ALL SELECT 5, 'LONGITUDE', count(*) FILTER (WHERE LONGITUDE IS DISTINCT FROM c_lon) FROM p
  UNION ALL SELECT 6, 'CRASH_SPEED_LIMIT', count(*) FILTER (WHERE CRASH_SPEED_LIMIT IS DISTINCT FROM c_speed) FROM p
  UNION ALL SELECT 7, 'WTHR_COND_ID', count(*) FILTER (WHERE WTHR_COND_ID IS DISTINCT FROM c_wthr) FROM p
  UNION ALL SELECT 8, 'LIGHT_COND_ID', count(*) FILTER (WHERE LIGHT_COND_ID IS DISTINCT FROM c_light) FROM p
)
SELECT FIELD, CHANGED, CHANGED / nullif((SELECT total FROM n), 0) AS CHANGED_SHARE FROM c
