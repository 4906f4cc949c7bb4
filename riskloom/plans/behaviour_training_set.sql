-- Per applicant and past month: statistics of the months M-6 to M and the worst level of the months M+1 to M+6.
WITH linked AS (
    SELECT b.SK_ID_CURR, coalesce(d.MONTHS_BALANCE, 0) AS m,
           CAST(CASE WHEN d.STATUS IN ('X', 'C') THEN '0' ELSE coalesce(d.STATUS, '0') END AS HUGEINT) AS v,
           CASE WHEN d.STATUS = 'X' THEN 1 ELSE 0 END AS unk
    FROM bureau b JOIN bureau_balance d ON b.SK_ID_BUREAU = d.SK_ID_BUREAU
),
moments AS (SELECT DISTINCT SK_ID_CURR, m FROM linked WHERE m <= -6),
past AS (
    SELECT a.SK_ID_CURR, a.m, CAST(count(*) AS HUGEINT) AS n, sum(v) AS s1, sum(v * v) AS s2, sum(v * v * v) AS s3,
           sum(v * v * v * v) AS s4, max(v) AS mx, min(v) AS mn, sum(unk) AS u
    FROM moments a JOIN linked l ON l.SK_ID_CURR = a.SK_ID_CURR AND l.m BETWEEN a.m - 6 AND a.m
    GROUP BY a.SK_ID_CURR, a.m
),
future AS (
    SELECT a.SK_ID_CURR, a.m, max(v) AS mx
    FROM moments a JOIN linked l ON l.SK_ID_CURR = a.SK_ID_CURR AND l.m BETWEEN a.m + 1 AND a.m + 6
    GROUP BY a.SK_ID_CURR, a.m
),
central AS (
    SELECT *, n * s2 - s1 * s1 AS d,
           CAST(n * n * s3 - 3 * n * s1 * s2 + 2 * s1 * s1 * s1 AS DOUBLE) AS num3,
           n * n * n * s4 - 4 * n * n * s1 * s3 + 6 * n * s1 * s1 * s2 - 3 * s1 * s1 * s1 * s1 AS num4
    FROM past
)
SELECT c.SK_ID_CURR, c.m AS MONTHS_BALANCE,
       CAST(s1 AS BIGINT) AS last_6_bureau_balance_dpd_level_sum,
       CAST(s1 AS DOUBLE) / CAST(n AS DOUBLE) AS last_6_bureau_balance_dpd_level_mean,
       CAST(c.mx AS DOUBLE) AS last_6_bureau_balance_dpd_level_max,
       CASE WHEN n >= 2 THEN sqrt(CAST(d AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE)) END AS last_6_bureau_balance_dpd_level_std,
       CASE WHEN c.mx = mn THEN 0.0 ELSE num3 / (CAST(d AS DOUBLE) * sqrt(CAST(d AS DOUBLE))) END AS last_6_bureau_balance_dpd_level_skew,
       CASE WHEN c.mx = mn THEN -3.0 ELSE CAST(num4 - 3 * d * d AS DOUBLE) / (CAST(d AS DOUBLE) * CAST(d AS DOUBLE)) END
           AS last_6_bureau_balance_dpd_level_kurt,
       CAST(u AS BIGINT) AS last_6_bureau_balance_status_unknown_sum,
       CAST(u AS DOUBLE) / CAST(n AS DOUBLE) AS last_6_bureau_balance_status_unknown_mean,
       CAST(f.mx AS DOUBLE) AS next_6_bureau_balance_dpd_level_max
FROM central c LEFT JOIN future f ON f.SK_ID_CURR = c.SK_ID_CURR AND f.m = c.m
