-- Each de-duplicated person with every unit row of its crash and unit number.
WITH p AS (SELECT DISTINCT * FROM primary_person),
u AS (SELECT DISTINCT * FROM units)
SELECT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, p.PRSN_TYPE_ID, p.PRSN_INJRY_SEV_ID, p.PRSN_GNDR_ID,
       p.PRSN_ETHNICITY_ID, p.DEATH_CNT, p.DRVR_ZIP,
       u.VIN, u.VEH_MAKE_ID, u.VEH_BODY_STYL_ID, u.VEH_LIC_STATE_ID, u.VEH_COLOR_ID
FROM p LEFT JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
