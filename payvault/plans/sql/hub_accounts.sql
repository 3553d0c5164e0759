-- Account hub: every account on either side, first seen on its earliest day.
WITH s AS (
    SELECT account_number_from AS a, CAST(transaction_dt AS DATE) AS d FROM stg_transactions
    UNION ALL
    SELECT account_number_to, CAST(transaction_dt AS DATE) FROM stg_transactions
)
SELECT md5(CAST(a AS VARCHAR)) AS hk_account_pk, a AS account_number, CAST(MIN(d) AS TIMESTAMPTZ) AS load_dt,
       'kafka-pg' AS load_src
FROM s GROUP BY a
