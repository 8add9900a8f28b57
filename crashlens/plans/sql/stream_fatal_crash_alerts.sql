-- Distinct killed person rows per crash.
SELECT CRASH_ID, count(*) AS KILLED
FROM (SELECT DISTINCT * FROM primary_person WHERE DEATH_CNT = 1)
GROUP BY 1
