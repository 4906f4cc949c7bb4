WITH rows AS (
    SELECT * EXCLUDE (TARGET), 1 AS is_train FROM application_train
    UNION ALL BY NAME
    SELECT *, 0 AS is_train FROM application_test
), different AS (
    SELECT SK_ID_CURR, count(*) AS n_distinct_rows
    FROM (SELECT DISTINCT * EXCLUDE (is_train) FROM rows) GROUP BY SK_ID_CURR
)
SELECT SK_ID_CURR, sum(is_train)::BIGINT AS n_train_rows, sum(1 - is_train)::BIGINT AS n_test_rows,
       any_value(n_distinct_rows) AS n_distinct_rows, min(is_train) < max(is_train) AS in_both
FROM rows JOIN different USING (SK_ID_CURR)
GROUP BY SK_ID_CURR HAVING count(*) > 1
