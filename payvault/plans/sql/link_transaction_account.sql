-- Operation to sender and receiver hub keys from its earliest row.
WITH e AS (
    SELECT operation_id, MIN(transaction_dt) AS t,
           FIRST(md5(CAST(account_number_from AS VARCHAR)) ORDER BY transaction_dt, md5(CAST(account_number_from AS VARCHAR)), md5(CAST(account_number_to AS VARCHAR))) AS f,
           FIRST(md5(CAST(account_number_to AS VARCHAR)) ORDER BY transaction_dt, md5(CAST(account_number_from AS VARCHAR)), md5(CAST(account_number_to AS VARCHAR))) AS r
    FROM stg_transactions GROUP BY 1
)
SELECT md5(md5(operation_id)) AS hk_l_transaction_account_pk, md5(operation_id) AS hk_transaction_id,
       f AS hk_account_from_id, r AS hk_account_to_id, CAST(CAST(t AS DATE) AS TIMESTAMPTZ) AS load_dt, 'kafka-pg' AS load_src
FROM e
