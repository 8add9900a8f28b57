-- The two-wheeler VIN list, as written to and read back from headered CSV.
WITH u AS (SELECT DISTINCT * FROM units)
SELECT VIN FROM u
WHERE VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE') AND VIN IS NOT NULL
