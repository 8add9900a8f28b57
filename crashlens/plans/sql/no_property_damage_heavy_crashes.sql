-- Crashes with a heavily damaged insured car or pickup and no note recording property damage.
WITH u AS (SELECT DISTINCT * FROM units),
d AS (SELECT DISTINCT * FROM damages)
SELECT DISTINCT u.CRASH_ID
FROM u
WHERE (u.VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
       OR u.VEH_DMAG_SCL_2_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST'))
  AND u.FIN_RESP_TYPE_ID IS NOT NULL AND u.FIN_RESP_TYPE_ID <> 'NA'
  AND u.VEH_BODY_STYL_ID IN ('PASSENGER CAR, 2-DOOR', 'PASSENGER CAR, 4-DOOR', 'POLICE CAR/TRUCK',
                             'PICKUP', 'SPORT UTILITY VEHICLE', 'NEV-NEIGHBORHOOD ELECTRIC VEHICLE', 'VAN')
  AND NOT EXISTS (
    SELECT 1 FROM d
    WHERE d.CRASH_ID = u.CRASH_ID AND d.DAMAGED_PROPERTY IS NOT NULL
      AND trim(d.DAMAGED_PROPERTY, ' ') <> '' AND strpos(d.DAMAGED_PROPERTY, 'NO DAMAGE') = 0
  )
