-- Operations still queued or in progress more than an hour before the data ends.
WITH l AS (
    SELECT operation_id, FIRST(status ORDER BY transaction_dt DESC, status DESC) AS status, MAX(transaction_dt) AS status_dt
    FROM stg_transactions GROUP BY 1
), m AS (SELECT MAX(transaction_dt) AS m FROM stg_transactions)
SELECT operation_id, status, status_dt, CAST(epoch(m.m) - epoch(status_dt) AS BIGINT) AS age_seconds
FROM l, m
WHERE status IN ('queued', 'in_progress') AND epoch(m.m) - epoch(status_dt) > 3600
