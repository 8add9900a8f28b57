-- VINs, trimmed and upper-cased, found in at least two distinct crashes.
SELECT upper(trim(VIN, ' ')) AS VIN, count(DISTINCT CRASH_ID) AS N_CRASHES,
       min(CRASH_ID) AS FIRST_CRASH_ID, max(CRASH_ID) AS LAST_CRASH_ID
FROM units WHERE VIN IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT CRASH_ID) >= 2
