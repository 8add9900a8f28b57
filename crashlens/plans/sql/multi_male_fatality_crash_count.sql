-- Number of crashes with more than two male persons killed.
WITH p AS (SELECT DISTINCT * FROM primary_person),
c AS (
  SELECT CRASH_ID FROM p WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT = 1
  GROUP BY CRASH_ID HAVING count(*) > 2
)
SELECT count(*) AS CRASH_COUNT FROM c
