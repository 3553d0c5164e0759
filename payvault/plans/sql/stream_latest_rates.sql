-- Newest staged rate per pair from the topic.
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
),
cv AS (
    SELECT payload, list_sort(map_keys(payload)) AS keys,
           list_count(map_values(payload)) < len(map_values(payload)) AS has_null,
           CASE WHEN regexp_full_match(payload['currency_code'], '[0-9]{1,3}') THEN lpad(payload['currency_code'], 3, '0') END AS currency_code,
           CASE WHEN regexp_full_match(payload['currency_code_with'], '[0-9]{1,3}') THEN lpad(payload['currency_code_with'], 3, '0') END AS currency_code_with,
           CASE WHEN regexp_full_match(payload['currency_with_div'], '-?[0-9]{1,10}(\.[0-9]{1,8})?') THEN TRY_CAST(payload['currency_with_div'] AS DECIMAL(18, 8)) END AS rate,
           CASE WHEN regexp_full_match(payload['date_update'], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN CAST(try_strptime(substr(payload['date_update'], 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END AS date_update
    FROM landed WHERE object_type = 'CURRENCY'
), ok AS (
    SELECT * FROM cv
    WHERE keys = ['currency_code', 'currency_code_with', 'currency_with_div', 'date_update'] AND NOT has_null
      AND currency_code IS NOT NULL AND currency_code_with IS NOT NULL AND rate IS NOT NULL AND date_update IS NOT NULL
)
SELECT currency_code, currency_code_with, FIRST(rate ORDER BY date_update DESC, rate DESC) AS rate, MAX(date_update) AS date_update
FROM ok GROUP BY 1, 2
