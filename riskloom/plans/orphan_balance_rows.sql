-- Credits of the monthly table that the credit table does not list.
SELECT SK_ID_BUREAU, count(*) AS n_rows, count(*) FILTER (WHERE MONTHS_BALANCE IS NULL) AS n_null_month,
       min(MONTHS_BALANCE) AS min_month, max(MONTHS_BALANCE) AS max_month
FROM bureau_balance
WHERE SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU FROM bureau)
GROUP BY SK_ID_BUREAU
