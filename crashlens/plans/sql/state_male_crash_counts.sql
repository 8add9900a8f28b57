-- Crashes involving at least one male person, per vehicle licence state.
WITH p AS (SELECT DISTINCT * FROM primary_person),
u AS (SELECT DISTINCT * FROM units)
SELECT u.VEH_LIC_STATE_ID, count(DISTINCT u.CRASH_ID) AS crash_count
FROM u JOIN (SELECT * FROM p WHERE PRSN_GNDR_ID = 'MALE') m ON u.CRASH_ID = m.CRASH_ID
GROUP BY u.VEH_LIC_STATE_ID
