WITH levels AS (
    SELECT SK_ID_BUREAU, coalesce(MONTHS_BALANCE, 0) AS MONTHS_BALANCE,
           CASE WHEN STATUS IN ('C', 'X') THEN 0 ELSE coalesce(STATUS, '0')::INT END AS bureau_balance_dpd_level
    FROM bureau_balance
)
SELECT SK_ID_CURR, SK_ID_BUREAU, MONTHS_BALANCE, bureau_balance_dpd_level,
       row_number() OVER (
           PARTITION BY SK_ID_CURR ORDER BY MONTHS_BALANCE DESC, SK_ID_BUREAU, bureau_balance_dpd_level
       ) - 1 AS position
FROM levels JOIN bureau USING (SK_ID_BUREAU)
