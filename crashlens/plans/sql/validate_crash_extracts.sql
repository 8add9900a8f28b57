-- Failing rows per table and key rule; every row is checked, duplicates included.
WITH ck AS (SELECT DISTINCT CRASH_ID FROM crashes),
uk AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units),
broken AS (
  SELECT 'crashes' AS TABLE_NAME, 'KEY_NULL' AS RULE FROM crashes WHERE CRASH_ID IS NULL
  UNION ALL SELECT 'units', 'KEY_NULL' FROM units WHERE CRASH_ID IS NULL OR UNIT_NBR IS NULL
  UNION ALL SELECT 'units', 'UNIT_NBR_RANGE' FROM units WHERE UNIT_NBR < 1
  UNION ALL SELECT 'units', 'ORPHAN_CRASH' FROM units
            WHERE CRASH_ID IS NOT NULL AND CRASH_ID NOT IN (SELECT CRASH_ID FROM ck)
  UNION ALL SELECT 'damages', 'KEY_NULL' FROM damages WHERE CRASH_ID IS NULL
  UNION ALL SELECT 'damages', 'ORPHAN_CRASH' FROM damages
            WHERE CRASH_ID IS NOT NULL AND CRASH_ID NOT IN (SELECT CRASH_ID FROM ck)
  UNION ALL SELECT 'primary_person', 'KEY_NULL' FROM primary_person
            WHERE CRASH_ID IS NULL OR UNIT_NBR IS NULL OR PRSN_NBR IS NULL
  UNION ALL SELECT 'primary_person', 'UNIT_NBR_RANGE' FROM primary_person WHERE UNIT_NBR < 1
  UNION ALL SELECT 'primary_person', 'PRSN_NBR_RANGE' FROM primary_person WHERE PRSN_NBR < 1
  UNION ALL SELECT 'primary_person', 'ORPHAN_UNIT' FROM primary_person t
            WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM uk WHERE uk.CRASH_ID = t.CRASH_ID AND uk.UNIT_NBR = t.UNIT_NBR)
  UNION ALL SELECT 'charges', 'KEY_NULL' FROM charges WHERE CRASH_ID IS NULL OR UNIT_NBR IS NULL
  UNION ALL SELECT 'charges', 'UNIT_NBR_RANGE' FROM charges WHERE UNIT_NBR < 1
  UNION ALL SELECT 'charges', 'PRSN_NBR_RANGE' FROM charges WHERE PRSN_NBR < 1
  UNION ALL SELECT 'charges', 'ORPHAN_UNIT' FROM charges t
            WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM uk WHERE uk.CRASH_ID = t.CRASH_ID AND uk.UNIT_NBR = t.UNIT_NBR)
  UNION ALL SELECT 'endorsements', 'KEY_NULL' FROM endorsements WHERE CRASH_ID IS NULL OR UNIT_NBR IS NULL
  UNION ALL SELECT 'endorsements', 'UNIT_NBR_RANGE' FROM endorsements WHERE UNIT_NBR < 1
  UNION ALL SELECT 'endorsements', 'ORPHAN_UNIT' FROM endorsements t
            WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM uk WHERE uk.CRASH_ID = t.CRASH_ID AND uk.UNIT_NBR = t.UNIT_NBR)
  UNION ALL SELECT 'restrictions', 'KEY_NULL' FROM restrictions WHERE CRASH_ID IS NULL OR UNIT_NBR IS NULL
  UNION ALL SELECT 'restrictions', 'UNIT_NBR_RANGE' FROM restrictions WHERE UNIT_NBR < 1
  UNION ALL SELECT 'restrictions', 'ORPHAN_UNIT' FROM restrictions t
            WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM uk WHERE uk.CRASH_ID = t.CRASH_ID AND uk.UNIT_NBR = t.UNIT_NBR)
)
SELECT TABLE_NAME, RULE, count(*) AS BAD_ROWS FROM broken GROUP BY 1, 2
