-- One summary row per crash found in crashes, units or persons.
WITH u AS (SELECT DISTINCT * FROM units),
p AS (SELECT DISTINCT * FROM primary_person),
c AS (SELECT DISTINCT * FROM charges),
ids AS (SELECT CRASH_ID FROM crashes UNION SELECT CRASH_ID FROM u UNION SELECT CRASH_ID FROM p),
uu AS (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS n, bool_or(coalesce(VEH_HNR_FL = 'Y', false)) AS hnr
       FROM u GROUP BY 1),
pp AS (SELECT CRASH_ID, count(*) AS n, count(*) FILTER (WHERE DEATH_CNT = 1) AS k,
              count(*) FILTER (WHERE PRSN_INJRY_SEV_ID IN ('INCAPACITATING INJURY',
                     'NON-INCAPACITATING INJURY', 'POSSIBLE INJURY')) AS i
       FROM p GROUP BY 1),
cc AS (SELECT CRASH_ID, count(*) AS n, count(*) FILTER (WHERE strpos(CHARGE, 'SPEED') > 0) AS s
       FROM c GROUP BY 1),
r AS (SELECT DISTINCT CRASH_ID FROM crashes)
SELECT ids.CRASH_ID, coalesce(uu.n, 0) AS N_UNITS, coalesce(pp.n, 0) AS N_PERSONS,
       coalesce(pp.k, 0) AS N_KILLED, coalesce(pp.i, 0) AS N_INJURED, coalesce(cc.n, 0) AS N_CHARGES,
       coalesce(cc.s, 0) AS N_SPEEDING_CHARGES, coalesce(uu.hnr, false) AS HIT_AND_RUN,
       r.CRASH_ID IS NOT NULL AS HAS_REPORT
FROM ids LEFT JOIN uu USING (CRASH_ID) LEFT JOIN pp USING (CRASH_ID)
LEFT JOIN cc USING (CRASH_ID) LEFT JOIN r USING (CRASH_ID)
