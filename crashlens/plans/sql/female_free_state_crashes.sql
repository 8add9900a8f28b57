-- The vehicle licence state with the most crashes in which no female was involved.
WITH p AS (SELECT DISTINCT * FROM primary_person),
u AS (SELECT DISTINCT * FROM units),
c AS (
  SELECT u.VEH_LIC_STATE_ID, count(DISTINCT u.CRASH_ID) AS crash_count
  FROM u
  WHERE u.CRASH_ID NOT IN (SELECT CRASH_ID FROM p WHERE PRSN_GNDR_ID = 'FEMALE')
  GROUP BY u.VEH_LIC_STATE_ID
)
SELECT * FROM c ORDER BY crash_count DESC, VEH_LIC_STATE_ID ASC NULLS FIRST LIMIT 1
