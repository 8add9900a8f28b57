-- Top 5 driver ZIPs by car crashes where alcohol contributed, per the driver's vehicle.
WITH p AS (SELECT DISTINCT * FROM primary_person),
u AS (SELECT DISTINCT * FROM units)
SELECT p.DRVR_ZIP, count(DISTINCT p.CRASH_ID) AS crash_count
FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE strpos(p.PRSN_TYPE_ID, 'DRIVER') > 0 AND p.DRVR_ZIP IS NOT NULL
  AND u.VEH_BODY_STYL_ID IN ('PASSENGER CAR, 2-DOOR', 'PASSENGER CAR, 4-DOOR', 'POLICE CAR/TRUCK',
                             'SPORT UTILITY VEHICLE', 'NEV-NEIGHBORHOOD ELECTRIC VEHICLE', 'VAN')
  AND (u.CONTRIB_FACTR_1_ID IN ('UNDER INFLUENCE - ALCOHOL', 'HAD BEEN DRINKING')
       OR u.CONTRIB_FACTR_2_ID IN ('UNDER INFLUENCE - ALCOHOL', 'HAD BEEN DRINKING'))
GROUP BY p.DRVR_ZIP
ORDER BY crash_count DESC, DRVR_ZIP ASC
LIMIT 5
