-- Person-unit pairs per body style and injury severity, and their share of the style.
WITH p AS (SELECT DISTINCT * FROM primary_person),
u AS (SELECT DISTINCT * FROM units),
c AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_INJRY_SEV_ID, count(*) AS PERSONS
  FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  GROUP BY 1, 2
)
SELECT *, PERSONS / sum(PERSONS) OVER (PARTITION BY VEH_BODY_STYL_ID) AS SHARE FROM c
