-- Latest status and counts per operation.
SELECT operation_id,
       FIRST(status ORDER BY transaction_dt DESC, status DESC) AS status,
       MAX(transaction_dt) AS status_dt,
       MIN(transaction_dt) AS first_dt,
       COUNT(*) AS n_rows,
       COUNT(DISTINCT status) AS n_statuses
FROM stg_transactions
GROUP BY 1
