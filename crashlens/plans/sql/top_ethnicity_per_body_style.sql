-- For each body style, the ethnicities with the most unit-person pairs.
WITH p AS (SELECT DISTINCT * FROM primary_person),
u AS (SELECT DISTINCT * FROM units),
c AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS n
  FROM u LEFT JOIN p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN')
  GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID
),
r AS (SELECT *, dense_rank() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY n DESC) AS rk FROM c)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM r WHERE rk = 1
