-- Distinct rows and crashes of each table by the county of the crash's current report.
WITH current_report AS (
  SELECT CRASH_ID, CNTY_ID FROM crashes
  QUALIFY row_number() OVER (PARTITION BY CRASH_ID
                             ORDER BY RPT_TS DESC, CRASH_TS DESC NULLS LAST, CNTY_ID DESC NULLS LAST) = 1),
filed AS (
  SELECT 'crashes' AS TABLE_NAME, CRASH_ID FROM (SELECT DISTINCT * FROM crashes)
  UNION ALL SELECT 'units', CRASH_ID FROM (SELECT DISTINCT * FROM units)
  UNION ALL SELECT 'primary_person', CRASH_ID FROM (SELECT DISTINCT * FROM primary_person)
  UNION ALL SELECT 'charges', CRASH_ID FROM (SELECT DISTINCT * FROM charges)
  UNION ALL SELECT 'damages', CRASH_ID FROM (SELECT DISTINCT * FROM damages)
  UNION ALL SELECT 'endorsements', CRASH_ID FROM (SELECT DISTINCT * FROM endorsements)
  UNION ALL SELECT 'restrictions', CRASH_ID FROM (SELECT DISTINCT * FROM restrictions)
  UNION ALL SELECT 'restraint_use', CRASH_ID FROM (SELECT DISTINCT * FROM restraint_use))
SELECT CNTY_ID, TABLE_NAME, count(*) AS ROWS_WRITTEN, count(DISTINCT CRASH_ID) AS CRASHES
FROM filed LEFT JOIN current_report USING (CRASH_ID) GROUP BY CNTY_ID, TABLE_NAME
