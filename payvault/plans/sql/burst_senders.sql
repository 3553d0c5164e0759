-- Accounts queueing at least 20 operations within some ten-minute span.
WITH q AS (
    SELECT account_number_from AS acc, operation_id, MIN(transaction_dt) AS t
    FROM stg_transactions WHERE status = 'queued' GROUP BY 1, 2
), c AS (
    SELECT a.acc, a.t, COUNT(*) AS cnt
    FROM q a JOIN q b ON a.acc = b.acc AND b.t >= a.t AND b.t < a.t + INTERVAL 10 MINUTE
    GROUP BY 1, 2
)
SELECT acc AS account_number, MAX(cnt) AS peak, FIRST(t ORDER BY cnt DESC, t) AS peak_start
FROM c GROUP BY 1 HAVING MAX(cnt) >= 20
