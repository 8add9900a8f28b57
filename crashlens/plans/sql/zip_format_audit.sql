-- Person rows and distinct ZIP texts per driver-ZIP format class.
SELECT CASE
         WHEN DRVR_ZIP IS NULL THEN 'MISSING'
         WHEN regexp_matches(DRVR_ZIP, '^0{5}$') THEN 'ALL_ZEROS'
         WHEN regexp_matches(DRVR_ZIP, '^[0-9]{5}$') THEN 'FIVE_DIGIT'
         WHEN regexp_matches(DRVR_ZIP, '^[0-9]{5}-[0-9]{4}$') THEN 'ZIP_PLUS_FOUR'
         WHEN regexp_matches(DRVR_ZIP, '^\s+[0-9]{5}\s*$|^[0-9]{5}\s+$') THEN 'PADDED'
         WHEN regexp_matches(DRVR_ZIP, '^[0-9]{4}$') THEN 'FOUR_DIGIT'
         ELSE 'OTHER' END AS ZIP_FORMAT,
       count(*) AS PERSONS, count(DISTINCT DRVR_ZIP) AS ZIP_CODES
FROM primary_person GROUP BY 1
