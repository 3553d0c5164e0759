-- Row counts of the nine vault tables after loading every day in order.
SELECT 'h_accounts' AS table_name, (SELECT COUNT(*) FROM (WITH s AS (
    SELECT account_number_from AS a, CAST(transaction_dt AS DATE) AS d FROM stg_transactions
    UNION ALL
    SELECT account_number_to, CAST(transaction_dt AS DATE) FROM stg_transactions
)
SELECT md5(CAST(a AS VARCHAR)) AS hk_account_pk, a AS account_number, CAST(MIN(d) AS TIMESTAMPTZ) AS load_dt,
       'kafka-pg' AS load_src
FROM s GROUP BY a)) AS row_count
UNION ALL SELECT 'h_countries', (SELECT COUNT(*) FROM (SELECT md5(country) AS hk_country_pk, country AS country_name,
       CAST(MIN(CAST(transaction_dt AS DATE)) AS TIMESTAMPTZ) AS load_dt, 'kafka-pg' AS load_src
FROM stg_transactions GROUP BY country))
UNION ALL SELECT 'h_transactions', (SELECT COUNT(*) FROM (WITH f AS (
    SELECT operation_id,
           FIRST(amount ORDER BY transaction_dt, amount, transaction_type) AS amount,
           FIRST(transaction_type ORDER BY transaction_dt, amount, transaction_type) AS transaction_type,
           MIN(transaction_dt) AS transaction_dt
    FROM stg_transactions GROUP BY 1
)
SELECT md5(operation_id) AS hk_transaction_pk, operation_id, amount, transaction_type, transaction_dt,
       CAST(CAST(transaction_dt AS DATE) AS TIMESTAMPTZ) AS load_dt, 'kafka-pg' AS load_src
FROM f))
UNION ALL SELECT 'h_currencies', (SELECT COUNT(*) FROM (WITH s AS (
    SELECT currency_code AS c, CAST(date_update AS DATE) AS d FROM stg_currencies
    UNION ALL
    SELECT currency_code_with, CAST(date_update AS DATE) FROM stg_currencies
    UNION ALL
    SELECT lpad(CAST(currency_code AS VARCHAR), 3, '0'), CAST(transaction_dt AS DATE) FROM stg_transactions
)
SELECT md5(c) AS hk_currency_pk, c AS currency_code, CAST(MIN(d) AS TIMESTAMPTZ) AS load_dt, 'kafka-pg' AS load_src
FROM s GROUP BY c))
UNION ALL SELECT 'l_transaction_account', (SELECT COUNT(*) FROM (WITH e AS (
    SELECT operation_id, MIN(transaction_dt) AS t,
           FIRST(md5(CAST(account_number_from AS VARCHAR)) ORDER BY transaction_dt, md5(CAST(account_number_from AS VARCHAR)), md5(CAST(account_number_to AS VARCHAR))) AS f,
           FIRST(md5(CAST(account_number_to AS VARCHAR)) ORDER BY transaction_dt, md5(CAST(account_number_from AS VARCHAR)), md5(CAST(account_number_to AS VARCHAR))) AS r
    FROM stg_transactions GROUP BY 1
)
SELECT md5(md5(operation_id)) AS hk_l_transaction_account_pk, md5(operation_id) AS hk_transaction_id,
       f AS hk_account_from_id, r AS hk_account_to_id, CAST(CAST(t AS DATE) AS TIMESTAMPTZ) AS load_dt, 'kafka-pg' AS load_src
FROM e))
UNION ALL SELECT 'l_transaction_country', (SELECT COUNT(*) FROM (WITH e AS (
    SELECT operation_id, MIN(transaction_dt) AS t, FIRST(md5(country) ORDER BY transaction_dt, md5(country)) AS c
    FROM stg_transactions GROUP BY 1
)
SELECT md5(md5(operation_id)) AS hk_l_transaction_country_pk, md5(operation_id) AS hk_transaction_id,
       c AS hk_country_id, CAST(CAST(t AS DATE) AS TIMESTAMPTZ) AS load_dt, 'kafka-pg' AS load_src
FROM e))
UNION ALL SELECT 'l_transaction_currency', (SELECT COUNT(*) FROM (WITH e AS (
    SELECT operation_id, MIN(transaction_dt) AS t,
           FIRST(md5(lpad(CAST(currency_code AS VARCHAR), 3, '0')) ORDER BY transaction_dt, md5(lpad(CAST(currency_code AS VARCHAR), 3, '0'))) AS c
    FROM stg_transactions GROUP BY 1
)
SELECT md5(md5(operation_id)) AS hk_l_transaction_currency_pk, md5(operation_id) AS hk_transaction_id,
       c AS hk_currency_id, CAST(CAST(t AS DATE) AS TIMESTAMPTZ) AS load_dt, 'kafka-pg' AS load_src
FROM e))
UNION ALL SELECT 's_transaction_status', (SELECT COUNT(*) FROM (SELECT DISTINCT md5(operation_id) AS hk_h_transaction, status, transaction_dt AS status_dt,
       CAST(CAST(transaction_dt AS DATE) AS TIMESTAMPTZ) AS load_dt, 'kafka-pg' AS load_src
FROM stg_transactions))
UNION ALL SELECT 's_currency_div', (SELECT COUNT(*) FROM (SELECT DISTINCT md5(currency_code) AS hk_h_currency, md5(currency_code_with) AS hk_h_currency_with,
       currency_with_div AS div, date_update, CAST(CAST(date_update AS DATE) AS TIMESTAMPTZ) AS load_dt, 'kafka-pg' AS load_src
FROM stg_currencies))
