-- Staged transaction messages sent on a later day than their event.
WITH vt AS (
    SELECT m.id, m.object_type, m.sent_dttm, m.payload,
           CASE WHEN json_valid(m.payload) AND json_type(m.payload) = 'OBJECT' THEN list_sort(json_keys(m.payload)) END AS keys,
           json_extract_string(m.payload, '$.amount') AS amount_t,
           json_extract_string(m.payload, '$.status') AS status,
           json_extract_string(m.payload, '$.country') AS country,
           json_extract_string(m.payload, '$.operation_id') AS op_t,
           json_extract_string(m.payload, '$.currency_code') AS code_t,
           json_extract_string(m.payload, '$.transaction_dt') AS dt_t,
           json_extract_string(m.payload, '$.transaction_type') AS transaction_type,
           json_extract_string(m.payload, '$.account_number_to') AS to_t,
           json_extract_string(m.payload, '$.account_number_from') AS from_t
    FROM landing_messages m
    WHERE m.object_type = 'TRANSACTION'
    QUALIFY row_number() OVER (PARTITION BY m.object_id, m.sent_dttm ORDER BY m.id) = 1
), ct AS (
    SELECT *,
           CASE WHEN regexp_full_match(op_t, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(op_t) END AS operation_id,
           CASE WHEN regexp_full_match(from_t, '-?[0-9]+') THEN TRY_CAST(from_t AS BIGINT) END AS account_number_from,
           CASE WHEN regexp_full_match(to_t, '-?[0-9]+') THEN TRY_CAST(to_t AS BIGINT) END AS account_number_to,
           CASE WHEN regexp_full_match(amount_t, '-?[0-9]+') THEN TRY_CAST(amount_t AS BIGINT) END AS amount,
           CASE WHEN regexp_full_match(code_t, '[0-9]{1,3}') THEN lpad(code_t, 3, '0') END AS currency_code,
           CASE WHEN regexp_full_match(dt_t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN CAST(try_strptime(substr(dt_t, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END AS transaction_dt
    FROM vt
), rt AS (
    SELECT *,
           CASE WHEN keys IS NULL OR keys <> ['account_number_from', 'account_number_to', 'amount', 'country', 'currency_code',
                                               'operation_id', 'status', 'transaction_dt', 'transaction_type'] THEN 'key_mismatch'
                WHEN json_type(payload, '$.amount') = 'NULL' OR json_type(payload, '$.status') = 'NULL'
                  OR json_type(payload, '$.country') = 'NULL' OR json_type(payload, '$.operation_id') = 'NULL'
                  OR json_type(payload, '$.currency_code') = 'NULL' OR json_type(payload, '$.transaction_dt') = 'NULL'
                  OR json_type(payload, '$.transaction_type') = 'NULL' OR json_type(payload, '$.account_number_to') = 'NULL'
                  OR json_type(payload, '$.account_number_from') = 'NULL' THEN 'null_value'
                WHEN operation_id IS NULL OR account_number_from IS NULL OR account_number_to IS NULL OR amount IS NULL
                  OR currency_code IS NULL OR transaction_dt IS NULL THEN 'bad_value'
                WHEN length(country) > 300 THEN 'too_long'
           END AS reason
    FROM ct
)
SELECT CAST(transaction_dt AS DATE) AS event_date, CAST(sent_dttm AS DATE) AS sent_date, COUNT(*) AS messages,
       MAX(CAST(floor(epoch(sent_dttm)) AS BIGINT) - CAST(epoch(transaction_dt) AS BIGINT)) AS max_delay_seconds
FROM rt
WHERE reason IS NULL AND CAST(sent_dttm AS DATE) > CAST(transaction_dt AS DATE)
GROUP BY 1, 2
