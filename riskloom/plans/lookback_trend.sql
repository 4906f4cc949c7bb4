-- Per bureau applicant: least-squares slope of level on recency position within six months.
WITH decoded AS (
    SELECT SK_ID_BUREAU,
           coalesce(MONTHS_BALANCE, 0) AS m,
           CASE WHEN coalesce(STATUS, '0') IN ('X', 'C') THEN 0 ELSE CAST(coalesce(STATUS, '0') AS INTEGER) END AS lvl
    FROM bureau_balance
),
linked AS (
    SELECT b.SK_ID_CURR, b.SK_ID_BUREAU, d.m, d.lvl
    FROM bureau b JOIN decoded d ON b.SK_ID_BUREAU = d.SK_ID_BUREAU
),
positioned AS (
    SELECT SK_ID_CURR, lvl,
           row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY m DESC, SK_ID_BUREAU, lvl) - 1 AS x
    FROM linked WHERE m >= -6
),
fits AS (
    SELECT SK_ID_CURR, count(*) AS n, regr_slope(lvl, x) AS slope FROM positioned GROUP BY SK_ID_CURR
)
SELECT a.SK_ID_CURR,
       CASE WHEN f.n = 1 THEN 0.0 ELSE f.slope END AS "6_period_trend_bureau_balance_dpd_level"
FROM (SELECT DISTINCT SK_ID_CURR FROM bureau) a LEFT JOIN fits f ON f.SK_ID_CURR = a.SK_ID_CURR
