WITH months AS (
    SELECT SK_ID_BUREAU, coalesce(MONTHS_BALANCE, 0) AS month,
        CASE WHEN coalesce(STATUS, '0') IN ('C', 'X') THEN 0 ELSE coalesce(STATUS, '0')::INT END AS level
    FROM bureau_balance
)
SELECT SK_ID_CURR,
    count(*) FILTER (month >= -6) AS last_6_bureau_balance_dpd_level_count,
    min(level) FILTER (month >= -6) AS last_6_bureau_balance_dpd_level_min,
    quantile_cont(level, 0.5) FILTER (month >= -6) AS last_6_bureau_balance_dpd_level_median,
    quantile_cont(level, 0.75) FILTER (month >= -6) - quantile_cont(level, 0.25) FILTER (month >= -6) AS last_6_bureau_balance_dpd_level_iqr,
    count(*) FILTER (month >= -12) AS last_12_bureau_balance_dpd_level_count,
    min(level) FILTER (month >= -12) AS last_12_bureau_balance_dpd_level_min,
    quantile_cont(level, 0.5) FILTER (month >= -12) AS last_12_bureau_balance_dpd_level_median,
    quantile_cont(level, 0.75) FILTER (month >= -12) - quantile_cont(level, 0.25) FILTER (month >= -12) AS last_12_bureau_balance_dpd_level_iqr
FROM bureau LEFT JOIN months USING (SK_ID_BUREAU)
GROUP BY SK_ID_CURR
