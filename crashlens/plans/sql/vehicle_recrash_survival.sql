-- Kaplan-Meier estimate of the time until a vehicle's next crash, per body style.
WITH current_report AS (
  SELECT CRASH_ID, CRASH_TS FROM crashes
  QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_TS DESC, CRASH_TS DESC NULLS LAST) = 1),
used AS (SELECT DISTINCT upper(trim(VIN)) AS vin, CRASH_ID, VEH_BODY_STYL_ID FROM units WHERE trim(VIN) <> ''),
spells AS (
  SELECT vin, CRASH_ID, CRASH_TS, lead(CRASH_TS) OVER (PARTITION BY vin ORDER BY CRASH_TS, CRASH_ID) AS again
  FROM (SELECT DISTINCT vin, CRASH_ID FROM used) JOIN current_report USING (CRASH_ID) WHERE CRASH_TS IS NOT NULL),
lengths AS (
  SELECT VEH_BODY_STYL_ID, again,
         (epoch_us(coalesce(again, (SELECT max(CRASH_TS) FROM current_report))) - epoch_us(CRASH_TS)) // 86400000000 AS DAYS
  FROM spells JOIN used USING (vin, CRASH_ID)),
steps AS (SELECT VEH_BODY_STYL_ID, DAYS, count(again) AS RECRASHES, count(*) AS ended FROM lengths GROUP BY ALL),
risks AS (
  SELECT *, sum(ended) OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY DAYS DESC) AS AT_RISK FROM steps)
SELECT VEH_BODY_STYL_ID, DAYS::INT AS DAYS, RECRASHES, AT_RISK::BIGINT AS AT_RISK,
       product(1 - RECRASHES / AT_RISK) OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY DAYS) AS SURVIVAL
FROM risks WHERE RECRASHES > 0
