-- Distinct VINs of two-wheeled units.
SELECT count(DISTINCT VIN) AS TWO_WHEELER_COUNT FROM units
WHERE VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
