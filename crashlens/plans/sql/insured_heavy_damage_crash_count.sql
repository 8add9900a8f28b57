-- Number of crashes returned by the insured heavy-damage analysis.
WITH u AS (SELECT DISTINCT * FROM units),
d AS (SELECT DISTINCT * FROM damages)
SELECT count(DISTINCT u.CRASH_ID) AS CRASH_COUNT
FROM u JOIN d ON u.CRASH_ID = d.CRASH_ID
WHERE (u.VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
       OR u.VEH_DMAG_SCL_2_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST'))
  AND strpos(d.DAMAGED_PROPERTY, 'NO DAMAGE') > 0
  AND u.FIN_RESP_TYPE_ID IS NOT NULL AND u.FIN_RESP_TYPE_ID <> 'NA'
  AND u.VEH_BODY_STYL_ID IN ('PASSENGER CAR, 2-DOOR', 'PASSENGER CAR, 4-DOOR', 'POLICE CAR/TRUCK',
                             'PICKUP', 'SPORT UTILITY VEHICLE', 'NEV-NEIGHBORHOOD ELECTRIC VEHICLE', 'VAN')
