-- Row counts of the ten analyses, in their default run order.
SELECT CAST(1 AS INTEGER) AS RUN_ORDER, 'multi_male_fatality_crashes' AS ANALYSIS, (
  SELECT count(*) FROM (
    -- Crashes with more than two male persons killed, counting de-duplicated person rows.
    WITH p AS (SELECT DISTINCT * FROM primary_person)
    SELECT CRASH_ID, count(*) AS NO_OF_MALES_KILLED
    FROM p
    WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT = 1
    GROUP BY CRASH_ID
    HAVING count(*) > 2
  )
) AS ROW_COUNT
UNION ALL
SELECT CAST(2 AS INTEGER) AS RUN_ORDER, 'two_wheelers' AS ANALYSIS, (
  SELECT count(*) FROM (
    -- VINs of two-wheeled unit rows, one per de-duplicated unit row.
    WITH u AS (SELECT DISTINCT * FROM units)
    SELECT VIN FROM u
    WHERE VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE') AND VIN IS NOT NULL
  )
) AS ROW_COUNT
UNION ALL
SELECT CAST(3 AS INTEGER) AS RUN_ORDER, 'fatal_no_airbag_makes' AS ANALYSIS, (
  SELECT count(*) FROM (
    -- Top 5 makes of cars whose driver died and whose airbag did not deploy, by distinct VINs.
    WITH p AS (SELECT DISTINCT * FROM primary_person),
    u AS (SELECT DISTINCT * FROM units),
    pairs AS (
      SELECT u.VEH_MAKE_ID, u.VIN
      FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
      WHERE strpos(p.PRSN_TYPE_ID, 'DRIVER') > 0 AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'
        AND p.DEATH_CNT = 1 AND strpos(u.VEH_BODY_STYL_ID, 'CAR') > 0
    )
    SELECT VEH_MAKE_ID, count(DISTINCT VIN) AS COUNT_VEHICLES
    FROM pairs GROUP BY VEH_MAKE_ID
    ORDER BY COUNT_VEHICLES DESC, VEH_MAKE_ID ASC NULLS FIRST
    LIMIT 5
  )
) AS ROW_COUNT
UNION ALL
SELECT CAST(4 AS INTEGER) AS RUN_ORDER, 'licensed_hit_and_run' AS ANALYSIS, (
  SELECT count(*) FROM (
    -- Distinct VINs of hit-and-run units whose driver holds a valid licence class.
    WITH p AS (SELECT DISTINCT * FROM primary_person),
    u AS (SELECT DISTINCT * FROM units)
    SELECT count(DISTINCT u.VIN) AS NO_OF_VEHICLES
    FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
    WHERE strpos(p.PRSN_TYPE_ID, 'DRIVER') > 0
      AND p.DRVR_LIC_CLS_ID IN ('CLASS A', 'CLASS B', 'CLASS C', 'CLASS M',
                                'CLASS A AND M', 'CLASS B AND M', 'CLASS C AND M')
      AND u.VEH_HNR_FL = 'Y'
  )
) AS ROW_COUNT
UNION ALL
SELECT CAST(5 AS INTEGER) AS RUN_ORDER, 'top_state_male_crashes' AS ANALYSIS, (
  SELECT count(*) FROM (
    -- The vehicle licence state with the most crashes involving a male person.
    WITH p AS (SELECT DISTINCT * FROM primary_person),
    u AS (SELECT DISTINCT * FROM units),
    c AS (
      SELECT u.VEH_LIC_STATE_ID, count(DISTINCT u.CRASH_ID) AS crash_count
      FROM u JOIN (SELECT * FROM p WHERE PRSN_GNDR_ID = 'MALE') m ON u.CRASH_ID = m.CRASH_ID
      GROUP BY u.VEH_LIC_STATE_ID
    )
    SELECT * FROM c ORDER BY crash_count DESC, VEH_LIC_STATE_ID ASC NULLS FIRST LIMIT 1
  )
) AS ROW_COUNT
UNION ALL
SELECT CAST(6 AS INTEGER) AS RUN_ORDER, 'casualty_makes_rank_band' AS ANALYSIS, (
  SELECT count(*) FROM (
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
  )
) AS ROW_COUNT
UNION ALL
SELECT CAST(7 AS INTEGER) AS RUN_ORDER, 'top_ethnicity_per_body_style' AS ANALYSIS, (
  SELECT count(*) FROM (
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
  )
) AS ROW_COUNT
UNION ALL
SELECT CAST(8 AS INTEGER) AS RUN_ORDER, 'alcohol_crash_zips' AS ANALYSIS, (
  SELECT count(*) FROM (
    -- Top 5 driver ZIPs by car crashes with an alcohol-positive person.
    WITH p AS (SELECT DISTINCT * FROM primary_person),
    u AS (SELECT DISTINCT * FROM units)
    SELECT p.DRVR_ZIP, count(DISTINCT p.CRASH_ID) AS crash_count
    FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
    WHERE p.PRSN_ALC_RSLT_ID = 'Positive' AND p.DRVR_ZIP IS NOT NULL
      AND u.VEH_BODY_STYL_ID IN ('PASSENGER CAR, 2-DOOR', 'PASSENGER CAR, 4-DOOR', 'POLICE CAR/TRUCK',
                                 'SPORT UTILITY VEHICLE', 'NEV-NEIGHBORHOOD ELECTRIC VEHICLE', 'VAN')
    GROUP BY p.DRVR_ZIP
    ORDER BY crash_count DESC, DRVR_ZIP ASC
    LIMIT 5
  )
) AS ROW_COUNT
UNION ALL
SELECT CAST(9 AS INTEGER) AS RUN_ORDER, 'insured_heavy_damage_crashes' AS ANALYSIS, (
  SELECT count(*) FROM (
    -- Crashes with a heavily damaged insured car or pickup and a note containing NO DAMAGE.
    WITH u AS (SELECT DISTINCT * FROM units),
    d AS (SELECT DISTINCT * FROM damages)
    SELECT DISTINCT u.CRASH_ID
    FROM u JOIN d ON u.CRASH_ID = d.CRASH_ID
    WHERE (u.VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
           OR u.VEH_DMAG_SCL_2_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST'))
      AND strpos(d.DAMAGED_PROPERTY, 'NO DAMAGE') > 0
      AND u.FIN_RESP_TYPE_ID IS NOT NULL AND u.FIN_RESP_TYPE_ID <> 'NA'
      AND u.VEH_BODY_STYL_ID IN ('PASSENGER CAR, 2-DOOR', 'PASSENGER CAR, 4-DOOR', 'POLICE CAR/TRUCK',
                                 'PICKUP', 'SPORT UTILITY VEHICLE', 'NEV-NEIGHBORHOOD ELECTRIC VEHICLE', 'VAN')
  )
) AS ROW_COUNT
UNION ALL
SELECT CAST(10 AS INTEGER) AS RUN_ORDER, 'speeding_makes' AS ANALYSIS, (
  SELECT count(*) FROM (
    -- Top 5 makes by speeding charges on units with a licensed person, a top-10 colour and a
    -- top-25 plate state; every unit-charge-person triple counts.
    WITH u AS (SELECT DISTINCT * FROM units),
    c AS (SELECT DISTINCT * FROM charges),
    p AS (SELECT DISTINCT * FROM primary_person),
    st AS (SELECT VEH_LIC_STATE_ID FROM u GROUP BY VEH_LIC_STATE_ID
           ORDER BY count(*) DESC, VEH_LIC_STATE_ID ASC NULLS FIRST LIMIT 25),
    co AS (SELECT VEH_COLOR_ID FROM u GROUP BY VEH_COLOR_ID
           ORDER BY count(*) DESC, VEH_COLOR_ID ASC NULLS FIRST LIMIT 10)
    SELECT u.VEH_MAKE_ID, count(*) AS total_offenses
    FROM u
    JOIN c ON u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR
    JOIN p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
    JOIN st ON u.VEH_LIC_STATE_ID = st.VEH_LIC_STATE_ID
    JOIN co ON u.VEH_COLOR_ID = co.VEH_COLOR_ID
    WHERE strpos(c.CHARGE, 'SPEED') > 0
      AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
    GROUP BY u.VEH_MAKE_ID
    ORDER BY total_offenses DESC, VEH_MAKE_ID ASC NULLS FIRST
    LIMIT 5
  )
) AS ROW_COUNT
