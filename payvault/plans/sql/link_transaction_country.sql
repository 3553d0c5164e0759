-- Operation to country hub key from its earliest row.
WITH e AS (
    SELECT operation_id, MIN(transaction_dt) AS t, FIRST(md5(country) ORDER BY transaction_dt, md5(country)) AS c
    FROM stg_transactions GROUP BY 1
)
SELECT md5(md5(operation_id)) AS hk_l_transaction_country_pk, md5(operation_id) AS hk_transaction_id,
       c AS hk_country_id, CAST(CAST(t AS DATE) AS TIMESTAMPTZ) AS load_dt, 'kafka-pg' AS load_src
FROM e
