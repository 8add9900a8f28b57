-- The vehicle licence state with the most crashes involving a male person.
WITH p AS (SELECT DISTINCT * FROM primary_person),
u AS (SELECT DISTINCT * FROM units),
c AS (
  SELECT u.VEH_LIC_STATE_ID, count(DISTINCT u.CRASH_ID) AS crash_count
  FROM u JOIN (SELECT * FROM p WHERE PRSN_GNDR_ID = 'MALE') m ON u.CRASH_ID = m.CRASH_ID
  GROUP BY u.VEH_LIC_STATE_ID
)
SELECT * FROM c ORDER BY crash_count DESC, VEH_LIC_STATE_ID ASC NULLS FIRST LIMIT 1
