-- Per licence restriction: units, hit-and-run units and their share.
WITH r AS (SELECT DISTINCT DRVR_LIC_RESTRIC_ID, CRASH_ID, UNIT_NBR FROM restrictions),
h AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units WHERE VEH_HNR_FL = 'Y')
SELECT r.DRVR_LIC_RESTRIC_ID, count(*) AS UNITS, count(h.CRASH_ID) AS HIT_AND_RUN_UNITS,
       count(h.CRASH_ID) / count(*) AS SHARE
FROM r LEFT JOIN h ON r.CRASH_ID = h.CRASH_ID AND r.UNIT_NBR = h.UNIT_NBR
GROUP BY 1
