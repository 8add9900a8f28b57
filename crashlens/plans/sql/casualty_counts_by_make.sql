-- Injured or killed persons per make, with the dense rank of the count.
WITH p AS (SELECT DISTINCT * FROM primary_person),
u AS (SELECT DISTINCT * FROM units),
c AS (
  SELECT u.VEH_MAKE_ID, count(*) AS CASUALTIES
  FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE p.PRSN_INJRY_SEV_ID IN ('KILLED', 'INCAPACITATING INJURY',
                                'NON-INCAPACITATING INJURY', 'POSSIBLE INJURY')
    AND u.VEH_MAKE_ID <> 'NA'
  GROUP BY u.VEH_MAKE_ID
)
SELECT VEH_MAKE_ID, CASUALTIES, dense_rank() OVER (ORDER BY CASUALTIES DESC) AS MAKE_RANK FROM c
