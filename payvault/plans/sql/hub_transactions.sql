-- Transaction hub: one row per operation from its first event.
WITH f AS (
    SELECT operation_id,
           FIRST(amount ORDER BY transaction_dt, amount, transaction_type) AS amount,
           FIRST(transaction_type ORDER BY transaction_dt, amount, transaction_type) AS transaction_type,
           MIN(transaction_dt) AS transaction_dt
    FROM stg_transactions GROUP BY 1
)
SELECT md5(operation_id) AS hk_transaction_pk, operation_id, amount, transaction_type, transaction_dt,
       CAST(CAST(transaction_dt AS DATE) AS TIMESTAMPTZ) AS load_dt, 'kafka-pg' AS load_src
FROM f
