-- Rows read and rows kept after removing exact duplicates, per analysis extract.
SELECT 'primary_person' AS TABLE_NAME, (SELECT count(*) FROM primary_person) AS ROWS_READ,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM primary_person)) AS ROWS_KEPT
UNION ALL
SELECT 'units', (SELECT count(*) FROM units), (SELECT count(*) FROM (SELECT DISTINCT * FROM units))
UNION ALL
SELECT 'charges', (SELECT count(*) FROM charges), (SELECT count(*) FROM (SELECT DISTINCT * FROM charges))
UNION ALL
SELECT 'damages', (SELECT count(*) FROM damages), (SELECT count(*) FROM (SELECT DISTINCT * FROM damages))
