-- Status-to-status transitions per day with the lower median gap.
WITH ev AS (
    SELECT DISTINCT operation_id, account_number_from, account_number_to, currency_code, country, status,
           transaction_type, amount, transaction_dt
    FROM stg_transactions
), p AS (
    SELECT operation_id, status, transaction_dt,
           LAG(status) OVER w AS from_status, LAG(transaction_dt) OVER w AS from_dt
    FROM ev WINDOW w AS (PARTITION BY operation_id ORDER BY transaction_dt, status)
)
SELECT CAST(transaction_dt AS DATE) AS date_update, from_status, status AS to_status, COUNT(*) AS transitions,
       CAST(quantile_disc(CAST(epoch(transaction_dt) - epoch(from_dt) AS BIGINT), 0.5) AS BIGINT) AS median_seconds
FROM p WHERE from_dt IS NOT NULL
GROUP BY 1, 2, 3
