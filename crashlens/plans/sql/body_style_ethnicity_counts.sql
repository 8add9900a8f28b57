-- Pairs of unit and person per body style and ethnicity, ranked inside the style.
WITH p AS (SELECT DISTINCT * FROM primary_person),
u AS (SELECT DISTINCT * FROM units),
c AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS PAIRS
  FROM u LEFT JOIN p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN')
  GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID
)
SELECT *, dense_rank() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY PAIRS DESC) AS STYLE_RANK FROM c
