-- Outcomes of every (person row, restraint row) pair; persons without a restraint row pair with null.
SELECT PRSN_TYPE_ID, PRSN_REST_ID, PRSN_AIRBAG_ID, count(*) AS PERSONS,
       count(*) FILTER (DEATH_CNT = 1) AS KILLED,
       count(*) FILTER (PRSN_INJRY_SEV_ID IN ('INCAPACITATING INJURY', 'NON-INCAPACITATING INJURY', 'POSSIBLE INJURY')) AS INJURED,
       KILLED / PERSONS AS DEATH_RATE, INJURED / PERSONS AS INJURY_RATE
FROM (SELECT DISTINCT * FROM primary_person)
LEFT JOIN (SELECT DISTINCT * FROM restraint_use) USING (CRASH_ID, UNIT_NBR, PRSN_NBR)
GROUP BY ALL
