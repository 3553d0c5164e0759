-- Topic records per arrival hour by class.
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
c AS (
    SELECT date_trunc('hour', "timestamp") AS hour,
           CASE WHEN v IS NULL THEN 'tombstone'
                WHEN object_id IS NULL OR object_type IS NULL OR sent_dttm IS NULL OR payload IS NULL THEN 'incomplete'
                WHEN row_number() OVER (PARTITION BY object_id, sent_dttm,
                        (object_id IS NULL OR object_type IS NULL OR sent_dttm IS NULL OR payload IS NULL)
                        ORDER BY "timestamp", "partition", "offset") = 1 THEN 'landed'
                ELSE 'duplicate' END AS cls
    FROM env
)
SELECT hour, COUNT(*) AS records, COUNT(*) FILTER (WHERE cls = 'tombstone') AS tombstones,
       COUNT(*) FILTER (WHERE cls = 'incomplete') AS incomplete, COUNT(*) FILTER (WHERE cls = 'duplicate') AS duplicates,
       COUNT(*) FILTER (WHERE cls = 'landed') AS landed
FROM c GROUP BY 1
