-- Outcome of each landed message above its key's saved position.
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
), vc AS (
    SELECT m.id, m.object_type, m.sent_dttm, m.payload,
           CASE WHEN json_valid(m.payload) AND json_type(m.payload) = 'OBJECT' THEN list_sort(json_keys(m.payload)) END AS keys,
           json_extract_string(m.payload, '$.date_update') AS du_t,
           json_extract_string(m.payload, '$.currency_code') AS c_t,
           json_extract_string(m.payload, '$.currency_with_div') AS r_t,
           json_extract_string(m.payload, '$.currency_code_with') AS w_t
    FROM landing_messages m
    WHERE m.object_type = 'CURRENCY'
    QUALIFY row_number() OVER (PARTITION BY m.object_id, m.sent_dttm ORDER BY m.id) = 1
), cc AS (
    SELECT *,
           CASE WHEN regexp_full_match(c_t, '[0-9]{1,3}') THEN lpad(c_t, 3, '0') END AS currency_code,
           CASE WHEN regexp_full_match(w_t, '[0-9]{1,3}') THEN lpad(w_t, 3, '0') END AS currency_code_with,
           CASE WHEN regexp_full_match(r_t, '-?[0-9]{1,10}(\.[0-9]{1,8})?') THEN TRY_CAST(r_t AS DECIMAL(18, 8)) END AS currency_with_div,
           CASE WHEN regexp_full_match(du_t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN CAST(try_strptime(substr(du_t, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END AS date_update
    FROM vc
), rc AS (
    SELECT *,
           CASE WHEN keys IS NULL OR keys <> ['currency_code', 'currency_code_with', 'currency_with_div', 'date_update'] THEN 'key_mismatch'
                WHEN json_type(payload, '$.date_update') = 'NULL' OR json_type(payload, '$.currency_code') = 'NULL'
                  OR json_type(payload, '$.currency_with_div') = 'NULL' OR json_type(payload, '$.currency_code_with') = 'NULL'
                  THEN 'null_value'
                WHEN currency_code IS NULL OR currency_code_with IS NULL OR currency_with_div IS NULL OR date_update IS NULL
                  THEN 'bad_value'
           END AS reason
    FROM cc
),
keyed AS (
    SELECT id, object_type, object_id, sent_dttm,
           object_type || '-' || strftime(CAST(sent_dttm AS DATE), '%Y-%m-%d') AS workflow_key
    FROM landing_messages WHERE object_type IN ('TRANSACTION', 'CURRENCY')
), saved AS (
    SELECT workflow_key, MAX(COALESCE(TRY_CAST(json_extract_string(workflow_settings, '$.last_loaded_offset') AS BIGINT), 0)) AS pos
    FROM load_progress GROUP BY 1
), fresh AS (
    SELECT k.* FROM keyed k LEFT JOIN saved s USING (workflow_key) WHERE k.id > COALESCE(s.pos, 0)
), lowest AS (
    SELECT object_type, object_id, sent_dttm, MIN(id) AS lowest_id FROM keyed GROUP BY 1, 2, 3
), checked AS (
    SELECT id, reason FROM rt UNION ALL SELECT id, reason FROM rc
)
SELECT f.id AS landing_id, f.workflow_key,
       CASE WHEN f.id > l.lowest_id THEN 'duplicate'
            WHEN c.reason IS NULL THEN 'staged' ELSE 'rejected' END AS outcome
FROM fresh f
JOIN lowest l USING (object_type, object_id, sent_dttm)
LEFT JOIN checked c ON c.id = f.id
