-- Per application row: ratio and difference features; x/0 is a signed infinity, 0/0 and missing give NULL.
WITH apps AS (
    SELECT * EXCLUDE (TARGET), 1 AS type FROM application_train
    UNION ALL BY NAME
    SELECT *, 0 AS type FROM application_test
),
clean AS (
    SELECT *, nullif(DAYS_LAST_PHONE_CHANGE, 0) AS phone, CNT_FAM_MEMBERS - CNT_CHILDREN AS non_child FROM apps
)
SELECT SK_ID_CURR, type,
       CASE WHEN AMT_ANNUITY IS NULL OR AMT_INCOME_TOTAL IS NULL THEN NULL WHEN AMT_INCOME_TOTAL <> 0 THEN CAST(AMT_ANNUITY AS DOUBLE) / CAST(AMT_INCOME_TOTAL AS DOUBLE) WHEN AMT_ANNUITY > 0 THEN CAST('Infinity' AS DOUBLE) WHEN AMT_ANNUITY < 0 THEN CAST('-Infinity' AS DOUBLE) END AS annuity_income_percentage,
       CASE WHEN OWN_CAR_AGE IS NULL OR DAYS_BIRTH IS NULL THEN NULL WHEN DAYS_BIRTH <> 0 THEN CAST(OWN_CAR_AGE AS DOUBLE) / CAST(DAYS_BIRTH AS DOUBLE) WHEN OWN_CAR_AGE > 0 THEN CAST('Infinity' AS DOUBLE) WHEN OWN_CAR_AGE < 0 THEN CAST('-Infinity' AS DOUBLE) END AS car_to_birth_ratio,
       CASE WHEN OWN_CAR_AGE IS NULL OR DAYS_EMPLOYED IS NULL THEN NULL WHEN DAYS_EMPLOYED <> 0 THEN CAST(OWN_CAR_AGE AS DOUBLE) / CAST(DAYS_EMPLOYED AS DOUBLE) WHEN OWN_CAR_AGE > 0 THEN CAST('Infinity' AS DOUBLE) WHEN OWN_CAR_AGE < 0 THEN CAST('-Infinity' AS DOUBLE) END AS car_to_employ_ratio,
       CASE WHEN CNT_CHILDREN IS NULL OR CNT_FAM_MEMBERS IS NULL THEN NULL WHEN CNT_FAM_MEMBERS <> 0 THEN CAST(CNT_CHILDREN AS DOUBLE) / CAST(CNT_FAM_MEMBERS AS DOUBLE) WHEN CNT_CHILDREN > 0 THEN CAST('Infinity' AS DOUBLE) WHEN CNT_CHILDREN < 0 THEN CAST('-Infinity' AS DOUBLE) END AS children_ratio,
       CASE WHEN AMT_CREDIT IS NULL OR AMT_ANNUITY IS NULL THEN NULL WHEN AMT_ANNUITY <> 0 THEN CAST(AMT_CREDIT AS DOUBLE) / CAST(AMT_ANNUITY AS DOUBLE) WHEN AMT_CREDIT > 0 THEN CAST('Infinity' AS DOUBLE) WHEN AMT_CREDIT < 0 THEN CAST('-Infinity' AS DOUBLE) END AS credit_to_annuity_ratio,
       CASE WHEN AMT_CREDIT IS NULL OR AMT_GOODS_PRICE IS NULL THEN NULL WHEN AMT_GOODS_PRICE <> 0 THEN CAST(AMT_CREDIT AS DOUBLE) / CAST(AMT_GOODS_PRICE AS DOUBLE) WHEN AMT_CREDIT > 0 THEN CAST('Infinity' AS DOUBLE) WHEN AMT_CREDIT < 0 THEN CAST('-Infinity' AS DOUBLE) END AS credit_to_goods_ratio,
       CASE WHEN AMT_CREDIT IS NULL OR AMT_INCOME_TOTAL IS NULL THEN NULL WHEN AMT_INCOME_TOTAL <> 0 THEN CAST(AMT_CREDIT AS DOUBLE) / CAST(AMT_INCOME_TOTAL AS DOUBLE) WHEN AMT_CREDIT > 0 THEN CAST('Infinity' AS DOUBLE) WHEN AMT_CREDIT < 0 THEN CAST('-Infinity' AS DOUBLE) END AS credit_to_income_ratio,
       CASE WHEN DAYS_EMPLOYED IS NULL OR DAYS_BIRTH IS NULL THEN NULL WHEN DAYS_BIRTH <> 0 THEN CAST(DAYS_EMPLOYED AS DOUBLE) / CAST(DAYS_BIRTH AS DOUBLE) WHEN DAYS_EMPLOYED > 0 THEN CAST('Infinity' AS DOUBLE) WHEN DAYS_EMPLOYED < 0 THEN CAST('-Infinity' AS DOUBLE) END AS days_employed_percentage,
       CASE WHEN AMT_INCOME_TOTAL IS NULL OR AMT_CREDIT IS NULL THEN NULL WHEN AMT_CREDIT <> 0 THEN CAST(AMT_INCOME_TOTAL AS DOUBLE) / CAST(AMT_CREDIT AS DOUBLE) WHEN AMT_INCOME_TOTAL > 0 THEN CAST('Infinity' AS DOUBLE) WHEN AMT_INCOME_TOTAL < 0 THEN CAST('-Infinity' AS DOUBLE) END AS income_credit_percentage,
       CASE WHEN AMT_INCOME_TOTAL IS NULL OR (1 + CNT_CHILDREN) IS NULL THEN NULL WHEN (1 + CNT_CHILDREN) <> 0 THEN CAST(AMT_INCOME_TOTAL AS DOUBLE) / CAST((1 + CNT_CHILDREN) AS DOUBLE) WHEN AMT_INCOME_TOTAL > 0 THEN CAST('Infinity' AS DOUBLE) WHEN AMT_INCOME_TOTAL < 0 THEN CAST('-Infinity' AS DOUBLE) END AS income_per_child,
       CASE WHEN AMT_INCOME_TOTAL IS NULL OR CNT_FAM_MEMBERS IS NULL THEN NULL WHEN CNT_FAM_MEMBERS <> 0 THEN CAST(AMT_INCOME_TOTAL AS DOUBLE) / CAST(CNT_FAM_MEMBERS AS DOUBLE) WHEN AMT_INCOME_TOTAL > 0 THEN CAST('Infinity' AS DOUBLE) WHEN AMT_INCOME_TOTAL < 0 THEN CAST('-Infinity' AS DOUBLE) END AS income_per_person,
       CASE WHEN AMT_ANNUITY IS NULL OR AMT_CREDIT IS NULL THEN NULL WHEN AMT_CREDIT <> 0 THEN CAST(AMT_ANNUITY AS DOUBLE) / CAST(AMT_CREDIT AS DOUBLE) WHEN AMT_ANNUITY > 0 THEN CAST('Infinity' AS DOUBLE) WHEN AMT_ANNUITY < 0 THEN CAST('-Infinity' AS DOUBLE) END AS payment_rate,
       CASE WHEN phone IS NULL OR DAYS_BIRTH IS NULL THEN NULL WHEN DAYS_BIRTH <> 0 THEN CAST(phone AS DOUBLE) / CAST(DAYS_BIRTH AS DOUBLE) WHEN phone > 0 THEN CAST('Infinity' AS DOUBLE) WHEN phone < 0 THEN CAST('-Infinity' AS DOUBLE) END AS phone_to_birth_ratio,
       CASE WHEN phone IS NULL OR DAYS_EMPLOYED IS NULL THEN NULL WHEN DAYS_EMPLOYED <> 0 THEN CAST(phone AS DOUBLE) / CAST(DAYS_EMPLOYED AS DOUBLE) WHEN phone > 0 THEN CAST('Infinity' AS DOUBLE) WHEN phone < 0 THEN CAST('-Infinity' AS DOUBLE) END AS phone_to_employ_ratio,
       non_child AS cnt_non_child,
       CASE WHEN CNT_CHILDREN IS NULL OR non_child IS NULL THEN NULL WHEN non_child <> 0 THEN CAST(CNT_CHILDREN AS DOUBLE) / CAST(non_child AS DOUBLE) WHEN CNT_CHILDREN > 0 THEN CAST('Infinity' AS DOUBLE) WHEN CNT_CHILDREN < 0 THEN CAST('-Infinity' AS DOUBLE) END AS child_to_non_child_ratio,
       CASE WHEN AMT_INCOME_TOTAL IS NULL OR non_child IS NULL THEN NULL WHEN non_child <> 0 THEN CAST(AMT_INCOME_TOTAL AS DOUBLE) / CAST(non_child AS DOUBLE) WHEN AMT_INCOME_TOTAL > 0 THEN CAST('Infinity' AS DOUBLE) WHEN AMT_INCOME_TOTAL < 0 THEN CAST('-Infinity' AS DOUBLE) END AS income_per_non_child,
       CASE WHEN AMT_CREDIT IS NULL OR CNT_FAM_MEMBERS IS NULL THEN NULL WHEN CNT_FAM_MEMBERS <> 0 THEN CAST(AMT_CREDIT AS DOUBLE) / CAST(CNT_FAM_MEMBERS AS DOUBLE) WHEN AMT_CREDIT > 0 THEN CAST('Infinity' AS DOUBLE) WHEN AMT_CREDIT < 0 THEN CAST('-Infinity' AS DOUBLE) END AS credit_per_person,
       CASE WHEN AMT_CREDIT IS NULL OR (1 + CNT_CHILDREN) IS NULL THEN NULL WHEN (1 + CNT_CHILDREN) <> 0 THEN CAST(AMT_CREDIT AS DOUBLE) / CAST((1 + CNT_CHILDREN) AS DOUBLE) WHEN AMT_CREDIT > 0 THEN CAST('Infinity' AS DOUBLE) WHEN AMT_CREDIT < 0 THEN CAST('-Infinity' AS DOUBLE) END AS credit_per_child,
       CASE WHEN AMT_CREDIT IS NULL OR non_child IS NULL THEN NULL WHEN non_child <> 0 THEN CAST(AMT_CREDIT AS DOUBLE) / CAST(non_child AS DOUBLE) WHEN AMT_CREDIT > 0 THEN CAST('Infinity' AS DOUBLE) WHEN AMT_CREDIT < 0 THEN CAST('-Infinity' AS DOUBLE) END AS credit_per_non_child
FROM clean
