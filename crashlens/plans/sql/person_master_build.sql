-- One row per person: the one known value of each column, and the columns with several.
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR,
       CASE WHEN count(DISTINCT PRSN_TYPE_ID) = 1 THEN min(PRSN_TYPE_ID) END AS PRSN_TYPE_ID,
       CASE WHEN count(DISTINCT PRSN_INJRY_SEV_ID) = 1 THEN min(PRSN_INJRY_SEV_ID) END AS PRSN_INJRY_SEV_ID,
       CASE WHEN count(DISTINCT PRSN_AGE) = 1 THEN min(PRSN_AGE) END AS PRSN_AGE,
       CASE WHEN count(DISTINCT PRSN_ETHNICITY_ID) = 1 THEN min(PRSN_ETHNICITY_ID) END AS PRSN_ETHNICITY_ID,
       CASE WHEN count(DISTINCT PRSN_GNDR_ID) = 1 THEN min(PRSN_GNDR_ID) END AS PRSN_GNDR_ID,
       CASE WHEN count(DISTINCT PRSN_EJCT_ID) = 1 THEN min(PRSN_EJCT_ID) END AS PRSN_EJCT_ID,
       CASE WHEN count(DISTINCT PRSN_AIRBAG_ID) = 1 THEN min(PRSN_AIRBAG_ID) END AS PRSN_AIRBAG_ID,
       CASE WHEN count(DISTINCT PRSN_HELMET_ID) = 1 THEN min(PRSN_HELMET_ID) END AS PRSN_HELMET_ID,
       CASE WHEN count(DISTINCT PRSN_ALC_RSLT_ID) = 1 THEN min(PRSN_ALC_RSLT_ID) END AS PRSN_ALC_RSLT_ID,
       CASE WHEN count(DISTINCT PRSN_DRG_RSLT_ID) = 1 THEN min(PRSN_DRG_RSLT_ID) END AS PRSN_DRG_RSLT_ID,
       CASE WHEN count(DISTINCT TOT_INJRY_CNT) = 1 THEN min(TOT_INJRY_CNT) END AS TOT_INJRY_CNT,
       CASE WHEN count(DISTINCT DEATH_CNT) = 1 THEN min(DEATH_CNT) END AS DEATH_CNT,
       CASE WHEN count(DISTINCT DRVR_LIC_TYPE_ID) = 1 THEN min(DRVR_LIC_TYPE_ID) END AS DRVR_LIC_TYPE_ID,
       CASE WHEN count(DISTINCT DRVR_LIC_STATE_ID) = 1 THEN min(DRVR_LIC_STATE_ID) END AS DRVR_LIC_STATE_ID,
       CASE WHEN count(DISTINCT DRVR_LIC_CLS_ID) = 1 THEN min(DRVR_LIC_CLS_ID) END AS DRVR_LIC_CLS_ID,
       CASE WHEN count(DISTINCT DRVR_ZIP) = 1 THEN min(DRVR_ZIP) END AS DRVR_ZIP,
       count(*) AS COPIES,
       list_filter([
         CASE WHEN count(DISTINCT DEATH_CNT) > 1 THEN 'DEATH_CNT' END,
         CASE WHEN count(DISTINCT DRVR_LIC_CLS_ID) > 1 THEN 'DRVR_LIC_CLS_ID' END,
         CASE WHEN count(DISTINCT DRVR_LIC_STATE_ID) > 1 THEN 'DRVR_LIC_STATE_ID' END,
         CASE WHEN count(DISTINCT DRVR_LIC_TYPE_ID) > 1 THEN 'DRVR_LIC_TYPE_ID' END,
         CASE WHEN count(DISTINCT DRVR_ZIP) > 1 THEN 'DRVR_ZIP' END,
         CASE WHEN count(DISTINCT PRSN_AGE) > 1 THEN 'PRSN_AGE' END,
         CASE WHEN count(DISTINCT PRSN_AIRBAG_ID) > 1 THEN 'PRSN_AIRBAG_ID' END,
         CASE WHEN count(DISTINCT PRSN_ALC_RSLT_ID) > 1 THEN 'PRSN_ALC_RSLT_ID' END,
         CASE WHEN count(DISTINCT PRSN_DRG_RSLT_ID) > 1 THEN 'PRSN_DRG_RSLT_ID' END,
         CASE WHEN count(DISTINCT PRSN_EJCT_ID) > 1 THEN 'PRSN_EJCT_ID' END,
         CASE WHEN count(DISTINCT PRSN_ETHNICITY_ID) > 1 THEN 'PRSN_ETHNICITY_ID' END,
         CASE WHEN count(DISTINCT PRSN_GNDR_ID) > 1 THEN 'PRSN_GNDR_ID' END,
         CASE WHEN count(DISTINCT PRSN_HELMET_ID) > 1 THEN 'PRSN_HELMET_ID' END,
         CASE WHEN count(DISTINCT PRSN_INJRY_SEV_ID) > 1 THEN 'PRSN_INJRY_SEV_ID' END,
         CASE WHEN count(DISTINCT PRSN_TYPE_ID) > 1 THEN 'PRSN_TYPE_ID' END,
         CASE WHEN count(DISTINCT TOT_INJRY_CNT) > 1 THEN 'TOT_INJRY_CNT' END], lambda name: name IS NOT NULL) AS CONFLICTS
FROM (SELECT DISTINCT * FROM primary_person)
GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR
