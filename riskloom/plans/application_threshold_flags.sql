-- Per application row: 1 when the day offset is below its threshold, else 0 (missing compares false).
SELECT SK_ID_CURR, 1 AS type,
       CASE WHEN DAYS_EMPLOYED < -2000 THEN 1 ELSE 0 END AS short_employment,
       CASE WHEN DAYS_BIRTH < -14000 THEN 1 ELSE 0 END AS young_age
FROM application_train
UNION ALL
SELECT SK_ID_CURR, 0,
       CASE WHEN DAYS_EMPLOYED < -2000 THEN 1 ELSE 0 END,
       CASE WHEN DAYS_BIRTH < -14000 THEN 1 ELSE 0 END
FROM application_test
