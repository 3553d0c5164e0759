-- Currency hub fed by both sides of the rate feed and by transactions.
WITH s AS (
    SELECT currency_code AS c, CAST(date_update AS DATE) AS d FROM stg_currencies
    UNION ALL
    SELECT currency_code_with, CAST(date_update AS DATE) FROM stg_currencies
    UNION ALL
    SELECT lpad(CAST(currency_code AS VARCHAR), 3, '0'), CAST(transaction_dt AS DATE) FROM stg_transactions
)
SELECT md5(c) AS hk_currency_pk, c AS currency_code, CAST(MIN(d) AS TIMESTAMPTZ) AS load_dt, 'kafka-pg' AS load_src
FROM s GROUP BY c
