-- Units per pair of damage-scale ratings, flagging heavy damage on either scale.
WITH u AS (SELECT DISTINCT * FROM units)
SELECT VEH_DMAG_SCL_1_ID, VEH_DMAG_SCL_2_ID, count(*) AS UNITS,
       coalesce(VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST'), false)
       OR coalesce(VEH_DMAG_SCL_2_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST'), false) AS HEAVY
FROM u GROUP BY 1, 2
