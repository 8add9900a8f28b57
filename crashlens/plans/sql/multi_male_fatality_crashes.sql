-- Crashes with more than two male persons killed, counting de-duplicated person rows.
WITH p AS (SELECT DISTINCT * FROM primary_person)
SELECT CRASH_ID, count(*) AS NO_OF_MALES_KILLED
FROM p
WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT = 1
GROUP BY CRASH_ID
HAVING count(*) > 2
