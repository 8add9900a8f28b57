-- Current-state crash table: per crash, the report with the greatest RPT_TS, ties settled
-- on the other columns in order with nulls lowest.
SELECT * FROM crashes
QUALIFY row_number() OVER (
  PARTITION BY CRASH_ID
  ORDER BY RPT_TS DESC, CRASH_TS DESC NULLS LAST, CNTY_ID DESC NULLS LAST,
           CRASH_SPEED_LIMIT DESC NULLS LAST, LATITUDE DESC NULLS LAST, LONGITUDE DESC NULLS LAST,
           CITY_NAME DESC NULLS LAST, WTHR_COND_ID DESC NULLS LAST, LIGHT_COND_ID DESC NULLS LAST) = 1
