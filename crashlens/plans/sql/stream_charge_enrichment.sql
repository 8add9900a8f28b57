-- Every charge row with make, plate state and body style of each de-duplicated unit row.
WITH u AS (SELECT DISTINCT * FROM units)
SELECT c.CRASH_ID, c.UNIT_NBR, c.PRSN_NBR, c.CHARGE, c.CITATION_NBR,
       u.VEH_MAKE_ID, u.VEH_LIC_STATE_ID, u.VEH_BODY_STYL_ID
FROM charges c LEFT JOIN u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
