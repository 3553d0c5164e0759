-- Staged rows as headerless CSV lines, quoting fields that need it.
WITH f AS (
    SELECT id, [CAST(amount AS VARCHAR), status, country, operation_id, lpad(CAST(currency_code AS VARCHAR), 3, '0'),
                strftime(transaction_dt, '%Y-%m-%d %H:%M:%S'), transaction_type,
                CAST(account_number_to AS VARCHAR), CAST(account_number_from AS VARCHAR)] AS fs
    FROM stg_transactions
)
SELECT id, array_to_string(list_transform(fs, lambda x: CASE WHEN regexp_matches(x, '[,"\r\n]')
                                                     THEN '"' || replace(x, '"', '""') || '"' ELSE x END), ',') AS line
FROM f
