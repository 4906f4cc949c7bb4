-- Per bureau applicant: 6- and 12-month delinquency statistics, brute force over linked rows.
WITH decoded AS (
    SELECT SK_ID_BUREAU,
           coalesce(MONTHS_BALANCE, 0) AS m,
           CASE WHEN coalesce(STATUS, '0') IN ('X', 'C') THEN 0 ELSE CAST(coalesce(STATUS, '0') AS INTEGER) END AS lvl,
           CASE WHEN STATUS = 'X' THEN 1 ELSE 0 END AS unk
    FROM bureau_balance
),
linked AS (
    SELECT b.SK_ID_CURR, d.m, d.lvl, d.unk
    FROM bureau b JOIN decoded d ON b.SK_ID_BUREAU = d.SK_ID_BUREAU
),
periods AS (SELECT * FROM (VALUES (6), (12)) t(p)),
windowed AS (
    SELECT l.SK_ID_CURR, p.p, CAST(l.lvl AS HUGEINT) AS v, l.unk FROM linked l JOIN periods p ON l.m >= -p.p
),
sums AS (
    SELECT SK_ID_CURR, p, CAST(count(*) AS HUGEINT) AS n, sum(v) AS s1, sum(v * v) AS s2, sum(v * v * v) AS s3,
           sum(v * v * v * v) AS s4, max(v) AS mx, min(v) AS mn, sum(unk) AS u
    FROM windowed GROUP BY SK_ID_CURR, p
),
moments AS (
    SELECT *, n * s2 - s1 * s1 AS d,
           n * n * s3 - 3 * n * s1 * s2 + 2 * s1 * s1 * s1 AS num3,
           n * n * n * s4 - 4 * n * n * s1 * s3 + 6 * n * s1 * s1 * s2 - 3 * s1 * s1 * s1 * s1 AS num4
    FROM sums
),
stats AS (
    SELECT SK_ID_CURR, p, s1, n, mx, u,
           CASE WHEN n >= 2 THEN sqrt(CAST(d AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE)) END AS std,
           CASE WHEN mx = mn THEN 0.0 ELSE CAST(num3 AS DOUBLE) / (CAST(d AS DOUBLE) * sqrt(CAST(d AS DOUBLE))) END AS skew,
           CASE WHEN mx = mn THEN -3.0 ELSE CAST(num4 - 3 * d * d AS DOUBLE) / (CAST(d AS DOUBLE) * CAST(d AS DOUBLE)) END AS kurt
    FROM moments
)
SELECT a.SK_ID_CURR,
       CAST(coalesce(s6.s1, 0) AS BIGINT) AS last_6_bureau_balance_dpd_level_sum,
       CAST(s6.s1 AS DOUBLE) / CAST(s6.n AS DOUBLE) AS last_6_bureau_balance_dpd_level_mean,
       CAST(s6.mx AS DOUBLE) AS last_6_bureau_balance_dpd_level_max,
       s6.std AS last_6_bureau_balance_dpd_level_std,
       s6.skew AS last_6_bureau_balance_dpd_level_skew,
       s6.kurt AS last_6_bureau_balance_dpd_level_kurt,
       CAST(coalesce(s6.u, 0) AS BIGINT) AS last_6_bureau_balance_status_unknown_sum,
       CAST(s6.u AS DOUBLE) / CAST(s6.n AS DOUBLE) AS last_6_bureau_balance_status_unknown_mean,
       CAST(coalesce(s12.s1, 0) AS BIGINT) AS last_12_bureau_balance_dpd_level_sum,
       CAST(s12.s1 AS DOUBLE) / CAST(s12.n AS DOUBLE) AS last_12_bureau_balance_dpd_level_mean,
       CAST(s12.mx AS DOUBLE) AS last_12_bureau_balance_dpd_level_max,
       s12.std AS last_12_bureau_balance_dpd_level_std,
       s12.skew AS last_12_bureau_balance_dpd_level_skew,
       s12.kurt AS last_12_bureau_balance_dpd_level_kurt,
       CAST(coalesce(s12.u, 0) AS BIGINT) AS last_12_bureau_balance_status_unknown_sum,
       CAST(s12.u AS DOUBLE) / CAST(s12.n AS DOUBLE) AS last_12_bureau_balance_status_unknown_mean
FROM (SELECT DISTINCT SK_ID_CURR FROM bureau) a
LEFT JOIN stats s6 ON s6.SK_ID_CURR = a.SK_ID_CURR AND s6.p = 6
LEFT JOIN stats s12 ON s12.SK_ID_CURR = a.SK_ID_CURR AND s12.p = 12
