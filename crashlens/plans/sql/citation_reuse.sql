-- Citation numbers on charges of at least two distinct crashes.
WITH c AS (SELECT DISTINCT * FROM charges)
SELECT CITATION_NBR, count(DISTINCT CRASH_ID) AS N_CRASHES, count(*) AS N_CHARGES,
       min(CRASH_ID) AS FIRST_CRASH_ID, max(CRASH_ID) AS LAST_CRASH_ID
FROM c WHERE CITATION_NBR IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT CRASH_ID) >= 2
