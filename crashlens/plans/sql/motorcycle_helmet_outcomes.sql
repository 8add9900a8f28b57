-- Motorcycle drivers per helmet use: riders, killed, incapacitated and kill rate.
WITH p AS (SELECT DISTINCT * FROM primary_person)
SELECT PRSN_HELMET_ID, count(*) AS RIDERS, count(*) FILTER (WHERE DEATH_CNT = 1) AS KILLED,
       count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'INCAPACITATING INJURY') AS INCAPACITATED,
       count(*) FILTER (WHERE DEATH_CNT = 1) / count(*) AS KILL_RATE
FROM p WHERE PRSN_TYPE_ID = 'DRIVER OF MOTORCYCLE TYPE VEHICLE'
GROUP BY 1
