-- Makes whose dense rank by injured or killed persons is 3 to 5.
WITH p AS (SELECT DISTINCT * FROM primary_person),
u AS (SELECT DISTINCT * FROM units),
c AS (
  SELECT u.VEH_MAKE_ID, count(*) AS n
  FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE p.PRSN_INJRY_SEV_ID IN ('KILLED', 'INCAPACITATING INJURY',
                                'NON-INCAPACITATING INJURY', 'POSSIBLE INJURY')
    AND u.VEH_MAKE_ID <> 'NA'
  GROUP BY u.VEH_MAKE_ID
),
r AS (SELECT VEH_MAKE_ID, dense_rank() OVER (ORDER BY n DESC) AS rk FROM c)
SELECT VEH_MAKE_ID FROM r WHERE rk BETWEEN 3 AND 5
