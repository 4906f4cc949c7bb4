WITH train AS (SELECT * REPLACE (nullif(CODE_GENDER, 'XNA') AS CODE_GENDER) FROM application_train),
test AS (SELECT * REPLACE (nullif(CODE_GENDER, 'XNA') AS CODE_GENDER) FROM application_test),
-- Reference rows of each fold: for 0 to 4 the training rows of the other folds, for 5 all of them.
seen AS (SELECT f.fold, t.* FROM range(6) f(fold) JOIN train t ON t.SK_ID_CURR % 5 <> f.fold),
anyone AS (SELECT fold, avg(TARGET) AS rate FROM seen GROUP BY fold),
applications AS (
    SELECT *, 1 AS type, SK_ID_CURR % 5 AS fold FROM train
    UNION ALL BY NAME
    SELECT *, 0 AS type, 5 AS fold FROM test
)
SELECT a.SK_ID_CURR, a.type,
    coalesce(r0.rate, anyone.rate) AS NAME_CONTRACT_TYPE_risk,
    coalesce(r1.rate, anyone.rate) AS CODE_GENDER_risk,
    coalesce(r2.rate, anyone.rate) AS FLAG_OWN_CAR_risk,
    coalesce(r3.rate, anyone.rate) AS FLAG_OWN_REALTY_risk,
    coalesce(r4.rate, anyone.rate) AS NAME_INCOME_TYPE_risk,
    coalesce(r5.rate, anyone.rate) AS NAME_EDUCATION_TYPE_risk,
    coalesce(r6.rate, anyone.rate) AS NAME_FAMILY_STATUS_risk,
    coalesce(r7.rate, anyone.rate) AS ORGANIZATION_TYPE_risk,
    coalesce(r8.rate, anyone.rate) AS OCCUPATION_TYPE_risk
FROM applications a LEFT JOIN anyone ON anyone.fold = a.fold
LEFT JOIN (SELECT fold, NAME_CONTRACT_TYPE AS category, avg(TARGET) AS rate FROM seen GROUP BY ALL) r0
    ON r0.fold = a.fold AND r0.category IS NOT DISTINCT FROM a.NAME_CONTRACT_TYPE
LEFT JOIN (SELECT fold, CODE_GENDER AS category, avg(TARGET) AS rate FROM seen GROUP BY ALL) r1
    ON r1.fold = a.fold AND r1.category IS NOT DISTINCT FROM a.CODE_GENDER
LEFT JOIN (SELECT fold, FLAG_OWN_CAR AS category, avg(TARGET) AS rate FROM seen GROUP BY ALL) r2
    ON r2.fold = a.fold AND r2.category IS NOT DISTINCT FROM a.FLAG_OWN_CAR
LEFT JOIN (SELECT fold, FLAG_OWN_REALTY AS category, avg(TARGET) AS rate FROM seen GROUP BY ALL) r3
    ON r3.fold = a.fold AND r3.category IS NOT DISTINCT FROM a.FLAG_OWN_REALTY
LEFT JOIN (SELECT fold, NAME_INCOME_TYPE AS category, avg(TARGET) AS rate FROM seen GROUP BY ALL) r4
    ON r4.fold = a.fold AND r4.category IS NOT DISTINCT FROM a.NAME_INCOME_TYPE
LEFT JOIN (SELECT fold, NAME_EDUCATION_TYPE AS category, avg(TARGET) AS rate FROM seen GROUP BY ALL) r5
    ON r5.fold = a.fold AND r5.category IS NOT DISTINCT FROM a.NAME_EDUCATION_TYPE
LEFT JOIN (SELECT fold, NAME_FAMILY_STATUS AS category, avg(TARGET) AS rate FROM seen GROUP BY ALL) r6
    ON r6.fold = a.fold AND r6.category IS NOT DISTINCT FROM a.NAME_FAMILY_STATUS
LEFT JOIN (SELECT fold, ORGANIZATION_TYPE AS category, avg(TARGET) AS rate FROM seen GROUP BY ALL) r7
    ON r7.fold = a.fold AND r7.category IS NOT DISTINCT FROM a.ORGANIZATION_TYPE
LEFT JOIN (SELECT fold, OCCUPATION_TYPE AS category, avg(TARGET) AS rate FROM seen GROUP BY ALL) r8
    ON r8.fold = a.fold AND r8.category IS NOT DISTINCT FROM a.OCCUPATION_TYPE
