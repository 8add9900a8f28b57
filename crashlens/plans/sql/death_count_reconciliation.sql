-- Crashes whose deaths by person records, severities and unit records are not all equal.
WITH people AS (
  SELECT CRASH_ID, bool_or(coalesce(DEATH_CNT = 1, false))::INT AS dead,
         bool_or(coalesce(PRSN_INJRY_SEV_ID = 'KILLED', false))::INT AS killed
  FROM primary_person GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR),
vehicles AS (SELECT CRASH_ID, coalesce(max(DEATH_CNT), 0) AS deaths FROM units GROUP BY CRASH_ID, UNIT_NBR),
by_person AS (SELECT CRASH_ID, sum(dead) AS dead, sum(killed) AS killed FROM people GROUP BY CRASH_ID),
by_unit AS (SELECT CRASH_ID, sum(deaths) AS deaths FROM vehicles GROUP BY CRASH_ID),
counts AS (
  SELECT CRASH_ID, coalesce(dead, 0)::BIGINT AS PERSONS_DEAD, coalesce(killed, 0)::BIGINT AS PERSONS_KILLED,
         coalesce(deaths, 0)::BIGINT AS UNIT_DEATHS
  FROM by_person FULL JOIN by_unit USING (CRASH_ID))
SELECT * FROM counts WHERE PERSONS_DEAD <> PERSONS_KILLED OR PERSONS_DEAD <> UNIT_DEATHS
