-- Drivers of two-unit crashes with one unit at fault, by age band and gender.
WITH people AS (
  SELECT CRASH_ID, UNIT_NBR, CASE WHEN count(DISTINCT PRSN_TYPE_ID) = 1 THEN min(PRSN_TYPE_ID) END AS kind,
         CASE WHEN count(DISTINCT PRSN_AGE) = 1 THEN min(PRSN_AGE) END AS age,
         CASE WHEN count(DISTINCT PRSN_GNDR_ID) = 1 THEN min(PRSN_GNDR_ID) END AS PRSN_GNDR_ID
  FROM primary_person GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR),
drivers AS (
  SELECT *, CASE
           WHEN age IS NULL OR age <= 0 THEN NULL
           WHEN age <= 15 THEN '0-15' WHEN age <= 20 THEN '16-20' WHEN age <= 24 THEN '21-24' WHEN age <= 34 THEN '25-34'
           WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54' WHEN age <= 64 THEN '55-64' WHEN age <= 74 THEN '65-74'
           ELSE '75+' END AS AGE_BAND
  FROM people WHERE strpos(kind, 'DRIVER') > 0),
sides AS (
  SELECT CRASH_ID, UNIT_NBR, count(*) FILTER (WHERE trim(CONTRIB_FACTR_1_ID) NOT IN ('', 'NA')
                                                 OR trim(CONTRIB_FACTR_2_ID) NOT IN ('', 'NA')) > 0 AS fault
  FROM units GROUP BY CRASH_ID, UNIT_NBR),
pairs AS (
  SELECT a.CRASH_ID, a.UNIT_NBR AS causer, b.UNIT_NBR AS other
  FROM sides a JOIN sides b ON a.CRASH_ID = b.CRASH_ID AND a.fault AND NOT b.fault
  WHERE (SELECT count(*) FROM sides s WHERE s.CRASH_ID = a.CRASH_ID) = 2
    AND EXISTS (SELECT 1 FROM drivers d WHERE d.CRASH_ID = a.CRASH_ID AND d.UNIT_NBR = a.UNIT_NBR)
    AND EXISTS (SELECT 1 FROM drivers d WHERE d.CRASH_ID = b.CRASH_ID AND d.UNIT_NBR = b.UNIT_NBR)),
groups AS (
  SELECT AGE_BAND, PRSN_GNDR_ID, count(*) FILTER (WHERE UNIT_NBR = causer) AS AT_FAULT,
         count(*) FILTER (WHERE UNIT_NBR = other) AS NOT_AT_FAULT
  FROM drivers JOIN pairs USING (CRASH_ID) GROUP BY ALL)
SELECT *, (AT_FAULT / (SELECT sum(AT_FAULT) FROM groups)) / nullif(NOT_AT_FAULT / (SELECT sum(NOT_AT_FAULT) FROM groups), 0) AS FAULT_RATIO
FROM groups
