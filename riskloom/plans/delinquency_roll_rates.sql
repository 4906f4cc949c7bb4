WITH levels AS (
    SELECT SK_ID_BUREAU, coalesce(MONTHS_BALANCE, 0) AS month,
        max(CASE WHEN coalesce(STATUS, '0') IN ('C', 'X') THEN 0 ELSE coalesce(STATUS, '0')::INT END) AS level
    FROM bureau_balance GROUP BY ALL
),
moves AS (
    SELECT a.level AS from_level, b.level AS to_level, count(*) AS n_moves
    FROM levels a JOIN levels b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.month = a.month + 1
    GROUP BY ALL
)
SELECT from_level, to_level, n_moves, n_moves / sum(n_moves) OVER (PARTITION BY from_level) AS share FROM moves
