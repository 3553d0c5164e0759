-- Saved positions after one incremental staging run.
WITH keyed AS (
    SELECT id, object_type || '-' || strftime(CAST(sent_dttm AS DATE), '%Y-%m-%d') AS workflow_key
    FROM landing_messages WHERE object_type IN ('TRANSACTION', 'CURRENCY')
), seen AS (SELECT workflow_key, MAX(id) AS seen FROM keyed GROUP BY 1),
saved AS (
    SELECT workflow_key, MAX(COALESCE(TRY_CAST(json_extract_string(workflow_settings, '$.last_loaded_offset') AS BIGINT), 0)) AS pos
    FROM load_progress GROUP BY 1
)
SELECT workflow_key, greatest(COALESCE(pos, 0), COALESCE(seen, 0)) AS last_loaded_offset
FROM seen FULL OUTER JOIN saved USING (workflow_key)
