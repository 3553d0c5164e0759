-- Counted CURRENCY messages that pass validation, typed.
WITH vc AS (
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
)
SELECT id AS landing_id, CAST(sent_dttm AS DATE) AS sent_date, currency_code, currency_code_with, currency_with_div, date_update
FROM rc WHERE reason IS NULL
