-- (credit, month) pairs reported more than once; a missing status counts as one status.
SELECT SK_ID_BUREAU, MONTHS_BALANCE, count(*) AS n_rows,
       count(DISTINCT coalesce(STATUS, chr(0))) AS n_statuses,
       count(DISTINCT coalesce(STATUS, chr(0))) > 1 AS conflicting
FROM bureau_balance
GROUP BY SK_ID_BUREAU, MONTHS_BALANCE
HAVING count(*) > 1
