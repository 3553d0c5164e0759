-- Settled turnover per event day and currency from the topic.
WITH r AS (
    SELECT topic, "partition", "offset", "timestamp", decode(value) AS v FROM topic_records
), o AS (
    SELECT *, CASE WHEN json_valid(v) THEN CAST(v AS JSON) END AS j FROM r
), oo AS (
    SELECT *, COALESCE(json_type(j) = 'OBJECT', false) AS obj FROM o
), env AS (
    SELECT topic, "partition", "offset", "timestamp", v,
           CASE WHEN obj AND json_type(CASE WHEN obj THEN j END, '$.object_id') = 'VARCHAR' THEN json_extract_string(CASE WHEN obj THEN j END, '$.object_id') END AS object_id,
           CASE WHEN obj AND json_type(CASE WHEN obj THEN j END, '$.object_type') = 'VARCHAR' THEN json_extract_string(CASE WHEN obj THEN j END, '$.object_type') END AS object_type,
           CASE WHEN obj AND json_type(CASE WHEN obj THEN j END, '$.sent_dttm') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(CASE WHEN obj THEN j END, '$.sent_dttm'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?')
                THEN CAST(try_strptime(substr(json_extract_string(CASE WHEN obj THEN j END, '$.sent_dttm'), 1, 19), '%Y-%m-%dT%H:%M:%S') AS TIMESTAMPTZ)
                     + to_milliseconds(COALESCE(TRY_CAST(rpad(NULLIF(regexp_extract(json_extract_string(CASE WHEN obj THEN j END, '$.sent_dttm'), '\.([0-9]{1,3})$', 1), ''), 3, '0') AS INTEGER), 0))
           END AS sent_dttm,
           CASE WHEN obj AND json_type(CASE WHEN obj THEN j END, '$.payload') = 'OBJECT'
                THEN json_transform(json_extract(CASE WHEN obj THEN j END, '$.payload'), '"MAP(VARCHAR, VARCHAR)"') END AS payload
    FROM oo
), landed AS (
    SELECT * FROM env
    WHERE object_id IS NOT NULL AND object_type IS NOT NULL AND sent_dttm IS NOT NULL AND payload IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_id, sent_dttm ORDER BY "timestamp", "partition", "offset") = 1
), tv AS (
    SELECT object_id, sent_dttm, payload,
           list_sort(map_keys(payload)) AS keys,
           list_count(map_values(payload)) < len(map_values(payload)) AS has_null,
           payload['amount'] AS amount_t, payload['status'] AS status, payload['country'] AS country,
           payload['operation_id'] AS op_t, payload['currency_code'] AS code_t, payload['transaction_dt'] AS dt_t,
           payload['transaction_type'] AS transaction_type, payload['account_number_to'] AS to_t,
           payload['account_number_from'] AS from_t
    FROM landed WHERE object_type = 'TRANSACTION'
), tt AS (
    SELECT *,
           CASE WHEN regexp_full_match(op_t, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(op_t) END AS operation_id,
           CASE WHEN regexp_full_match(from_t, '-?[0-9]+') THEN TRY_CAST(from_t AS BIGINT) END AS account_number_from,
           CASE WHEN regexp_full_match(to_t, '-?[0-9]+') THEN TRY_CAST(to_t AS BIGINT) END AS account_number_to,
           CASE WHEN regexp_full_match(amount_t, '-?[0-9]+') THEN TRY_CAST(amount_t AS BIGINT) END AS amount,
           CASE WHEN regexp_full_match(code_t, '[0-9]{1,3}') THEN lpad(code_t, 3, '0') END AS currency_code,
           CASE WHEN regexp_full_match(dt_t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN CAST(try_strptime(substr(dt_t, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END AS transaction_dt
    FROM tv
), staged AS (
    SELECT * FROM tt
    WHERE keys = ['account_number_from', 'account_number_to', 'amount', 'country', 'currency_code',
                  'operation_id', 'status', 'transaction_dt', 'transaction_type']
      AND NOT has_null
      AND operation_id IS NOT NULL AND account_number_from IS NOT NULL AND account_number_to IS NOT NULL
      AND amount IS NOT NULL AND currency_code IS NOT NULL AND transaction_dt IS NOT NULL
      AND length(country) <= 300
)
SELECT CAST(transaction_dt AS DATE) AS date_update, currency_code, SUM(amount) AS amount_total, COUNT(*) AS cnt_rows
FROM staged WHERE status = 'done' AND amount > 0
GROUP BY 1, 2
