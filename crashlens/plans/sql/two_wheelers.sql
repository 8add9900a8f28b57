-- VINs of two-wheeled unit rows, one per de-duplicated unit row.
WITH u AS (SELECT DISTINCT * FROM units)
SELECT VIN FROM u
WHERE VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE') AND VIN IS NOT NULL
