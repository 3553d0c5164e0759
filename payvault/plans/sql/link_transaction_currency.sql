-- Operation to currency hub key from its earliest row.
WITH e AS (
    SELECT operation_id, MIN(transaction_dt) AS t,
           FIRST(md5(lpad(CAST(currency_code AS VARCHAR), 3, '0')) ORDER BY transaction_dt, md5(lpad(CAST(currency_code AS VARCHAR), 3, '0'))) AS c
    FROM stg_transactions GROUP BY 1
)
SELECT md5(md5(operation_id)) AS hk_l_transaction_currency_pk, md5(operation_id) AS hk_transaction_id,
       c AS hk_currency_id, CAST(CAST(t AS DATE) AS TIMESTAMPTZ) AS load_dt, 'kafka-pg' AS load_src
FROM e
