-- Distinct credit owners and whether each is a known application.
SELECT b.SK_ID_CURR,
       b.SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test)
           AS in_applications
FROM (SELECT DISTINCT SK_ID_CURR FROM bureau) b
