-- Units per make and the share with proof of financial responsibility.
WITH u AS (SELECT DISTINCT * FROM units)
SELECT VEH_MAKE_ID, count(*) AS UNITS,
       count(*) FILTER (WHERE FIN_RESP_TYPE_ID IS NOT NULL AND FIN_RESP_TYPE_ID <> 'NA') AS INSURED,
       count(*) FILTER (WHERE FIN_RESP_TYPE_ID IS NOT NULL AND FIN_RESP_TYPE_ID <> 'NA') / count(*) AS INSURED_SHARE
FROM u GROUP BY 1
