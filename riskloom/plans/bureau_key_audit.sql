WITH applicants AS (
    SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test
), different AS (
    SELECT SK_ID_BUREAU, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM bureau) GROUP BY SK_ID_BUREAU
)
SELECT SK_ID_BUREAU, count(*) AS n_rows, any_value(n_distinct_rows) AS n_distinct_rows,
       count(DISTINCT SK_ID_CURR) AS n_owners,
       bool_and(SK_ID_CURR IN (SELECT SK_ID_CURR FROM applicants)) AS owner_is_applicant
FROM bureau JOIN different USING (SK_ID_BUREAU)
GROUP BY SK_ID_BUREAU HAVING n_rows > 1 OR NOT owner_is_applicant
