WITH linked AS (
    SELECT b.SK_ID_CURR, coalesce(m.MONTHS_BALANCE, 0) AS month, coalesce(m.STATUS, '0') AS status
    FROM bureau b JOIN bureau_balance m USING (SK_ID_BUREAU)
), statuses AS (
    SELECT SK_ID_CURR, sum(n)::BIGINT AS n_rows, log2(sum(n)) - sum(n * log2(n)) / sum(n) AS status_entropy
    FROM (SELECT SK_ID_CURR, status, count(*) AS n FROM linked GROUP BY ALL) GROUP BY SK_ID_CURR
), months AS (
    SELECT SK_ID_CURR, arg_max(month, n * 1000 + month) AS busiest_month
    FROM (SELECT SK_ID_CURR, month, count(*) AS n FROM linked GROUP BY ALL) GROUP BY SK_ID_CURR
)
SELECT a.SK_ID_CURR, coalesce(n_rows, 0) AS n_rows, status_entropy, busiest_month
FROM (SELECT DISTINCT SK_ID_CURR FROM bureau) a LEFT JOIN statuses USING (SK_ID_CURR) LEFT JOIN months USING (SK_ID_CURR)
