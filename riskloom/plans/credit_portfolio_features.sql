WITH credits AS (SELECT DISTINCT * FROM bureau),
gaps AS (
    SELECT *, lead(DAYS_CREDIT) OVER (PARTITION BY SK_ID_CURR ORDER BY DAYS_CREDIT) - DAYS_CREDIT AS gap FROM credits
),
sums AS (
    SELECT SK_ID_CURR, count(*) AS n_credits, count(*) FILTER (CREDIT_ACTIVE = 'Active') AS n_active,
        count(DISTINCT CREDIT_TYPE) AS n_credit_types,
        coalesce(sum(AMT_CREDIT_SUM), 0) AS credit_sum, coalesce(sum(AMT_CREDIT_SUM_DEBT), 0) AS debt_sum,
        max(CREDIT_DAY_OVERDUE) AS max_day_overdue, max(DAYS_CREDIT) AS newest_credit_day, avg(gap) AS mean_days_between
    FROM gaps GROUP BY SK_ID_CURR
)
SELECT SK_ID_CURR, n_credits, n_active, n_credit_types, credit_sum, debt_sum,
    CASE WHEN credit_sum <> 0 THEN debt_sum / credit_sum
         WHEN debt_sum > 0 THEN 'Infinity'::DOUBLE WHEN debt_sum < 0 THEN '-Infinity'::DOUBLE END AS debt_ratio,
    max_day_overdue, newest_credit_day, mean_days_between
FROM sums
