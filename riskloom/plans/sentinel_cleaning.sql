-- Per application row: gender 'XNA' and phone-change day 0 read as missing.
SELECT SK_ID_CURR, 1 AS type, nullif(CODE_GENDER, 'XNA') AS CODE_GENDER, nullif(DAYS_LAST_PHONE_CHANGE, 0) AS DAYS_LAST_PHONE_CHANGE
FROM application_train
UNION ALL
SELECT SK_ID_CURR, 0, nullif(CODE_GENDER, 'XNA'), nullif(DAYS_LAST_PHONE_CHANGE, 0) FROM application_test
