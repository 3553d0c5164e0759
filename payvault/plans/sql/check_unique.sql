-- Repeated values of the declared keys of landing, ledger and staging.
SELECT 'landing_messages' AS table_name, 'id' AS key_column, CAST(id AS VARCHAR) AS key_value, COUNT(*) AS n
FROM landing_messages GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'load_progress', 'id', CAST(id AS VARCHAR), COUNT(*) FROM load_progress GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'load_progress', 'workflow_key', workflow_key, COUNT(*) FROM load_progress GROUP BY workflow_key HAVING COUNT(*) > 1
UNION ALL SELECT 'stg_transactions', 'id', CAST(id AS VARCHAR), COUNT(*) FROM stg_transactions GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'stg_currencies', 'id', CAST(id AS VARCHAR), COUNT(*) FROM stg_currencies GROUP BY id HAVING COUNT(*) > 1
