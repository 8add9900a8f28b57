-- Pairs of crashes at most 2 hours and 5 km apart, compared without cells or slots.
WITH located AS (
  SELECT CRASH_ID, epoch_us(CRASH_TS) AS at, radians(LATITUDE) AS lat, radians(LONGITUDE) AS lon
  FROM (SELECT * FROM crashes QUALIFY row_number() OVER (
          PARTITION BY CRASH_ID
          ORDER BY RPT_TS DESC, CRASH_TS DESC NULLS LAST, CNTY_ID DESC NULLS LAST, CRASH_SPEED_LIMIT DESC NULLS LAST,
                   LATITUDE DESC NULLS LAST, LONGITUDE DESC NULLS LAST) = 1)
  WHERE CRASH_TS IS NOT NULL AND LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0 AND LONGITUDE = 0)),
pairs AS (
  SELECT a.CRASH_ID AS PRIMARY_CRASH_ID, b.CRASH_ID AS SECONDARY_CRASH_ID, (b.at - a.at) / 6e7 AS MINUTES_AFTER,
         2 * 6371 * asin(sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2)) AS DISTANCE_KM
  FROM located a JOIN located b ON b.at > a.at AND b.at <= a.at + 7200000000)
SELECT * FROM pairs WHERE DISTANCE_KM <= 5
