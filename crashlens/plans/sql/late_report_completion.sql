-- Monthly crashes per county, projected by how older months grew from each age to the next.
WITH known AS (
  SELECT CNTY_ID, CRASH_TS, min(RPT_TS) OVER (PARTITION BY CRASH_ID) AS first_report
  FROM crashes WHERE RPT_TS < TIMESTAMP '2024-01-01'
  QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_TS DESC, CRASH_TS DESC NULLS LAST, CNTY_ID DESC NULLS LAST) = 1),
dated AS (
  SELECT CNTY_ID, year(CRASH_TS) AS y, month(CRASH_TS) AS m, 2023 * 12 + 12 - year(CRASH_TS) * 12 - month(CRASH_TS) AS age,
         greatest(0, year(first_report) * 12 + month(first_report) - year(CRASH_TS) * 12 - month(CRASH_TS)) AS delay
  FROM known WHERE CNTY_ID IS NOT NULL AND CRASH_TS < TIMESTAMP '2024-01-01'),
growth AS (
  SELECT j, coalesce((SELECT count(*) FROM dated WHERE age >= j + 1 AND delay <= j + 1)
                     / nullif((SELECT count(*) FROM dated WHERE age >= j + 1 AND delay <= j), 0), 1) AS g
  FROM (SELECT unnest(range((SELECT max(age) + 1 FROM dated))) AS j)),
months AS (SELECT CNTY_ID, y, m, age, count(*) AS n FROM dated GROUP BY ALL)
SELECT CNTY_ID, y::INT AS CRASH_YEAR, m::INT AS CRASH_MONTH, n AS REPORTED,
       n * (SELECT product(g) FROM growth WHERE j >= age) AS EXPECTED_FINAL
FROM months
