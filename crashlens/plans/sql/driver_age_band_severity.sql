-- Drivers per age band and injury severity, and their share of the band.
WITH p AS (SELECT DISTINCT * FROM primary_person),
d AS (
  SELECT CASE
           WHEN PRSN_AGE IS NULL OR PRSN_AGE <= 0 THEN NULL
           WHEN PRSN_AGE <= 15 THEN '0-15' WHEN PRSN_AGE <= 20 THEN '16-20'
           WHEN PRSN_AGE <= 24 THEN '21-24' WHEN PRSN_AGE <= 34 THEN '25-34'
           WHEN PRSN_AGE <= 44 THEN '35-44' WHEN PRSN_AGE <= 54 THEN '45-54'
           WHEN PRSN_AGE <= 64 THEN '55-64' WHEN PRSN_AGE <= 74 THEN '65-74'
           ELSE '75+' END AS AGE_BAND,
         PRSN_INJRY_SEV_ID
  FROM p WHERE strpos(PRSN_TYPE_ID, 'DRIVER') > 0
),
c AS (SELECT AGE_BAND, PRSN_INJRY_SEV_ID, count(*) AS DRIVERS FROM d GROUP BY 1, 2)
SELECT *, DRIVERS / sum(DRIVERS) OVER (PARTITION BY AGE_BAND) AS SHARE FROM c
