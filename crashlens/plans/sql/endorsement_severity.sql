-- Per licence endorsement: units, crashes and units with a killed person.
WITH e AS (SELECT DISTINCT DRVR_LIC_ENDORS_ID, CRASH_ID, UNIT_NBR FROM endorsements),
f AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM primary_person WHERE DEATH_CNT = 1)
SELECT e.DRVR_LIC_ENDORS_ID, count(*) AS UNITS, count(DISTINCT e.CRASH_ID) AS CRASHES,
       count(f.CRASH_ID) AS FATAL_UNITS
FROM e LEFT JOIN f ON e.CRASH_ID = f.CRASH_ID AND e.UNIT_NBR = f.UNIT_NBR
GROUP BY 1
