-- Per credit owner: credits, credits with monthly rows, monthly rows and month range.
WITH owned AS (SELECT DISTINCT SK_ID_CURR, SK_ID_BUREAU FROM bureau),
per_credit AS (
    SELECT SK_ID_BUREAU, count(*) AS n_rows, min(MONTHS_BALANCE) AS lo, max(MONTHS_BALANCE) AS hi
    FROM bureau_balance GROUP BY SK_ID_BUREAU
)
SELECT o.SK_ID_CURR, count(*) AS n_credits, count(p.n_rows) AS n_credits_with_months,
       CAST(coalesce(sum(p.n_rows), 0) AS BIGINT) AS n_month_rows, min(p.lo) AS first_month, max(p.hi) AS last_month
FROM owned o LEFT JOIN per_credit p ON o.SK_ID_BUREAU = p.SK_ID_BUREAU
GROUP BY o.SK_ID_CURR
