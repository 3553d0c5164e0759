-- Status satellite: distinct (operation, status, time).
SELECT DISTINCT md5(operation_id) AS hk_h_transaction, status, transaction_dt AS status_dt,
       CAST(CAST(transaction_dt AS DATE) AS TIMESTAMPTZ) AS load_dt, 'kafka-pg' AS load_src
FROM stg_transactions
