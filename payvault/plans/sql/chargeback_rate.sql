-- Share of operations settled per day and currency that were charged back.
WITH tx AS (
    SELECT *, CAST(transaction_dt AS DATE) AS d, lpad(CAST(currency_code AS VARCHAR), 3, '0') AS cur
    FROM stg_transactions
),
settled AS (SELECT DISTINCT d, cur, operation_id FROM tx WHERE status = 'done'),
cb AS (SELECT DISTINCT operation_id FROM tx WHERE status = 'chargeback')
SELECT s.d AS date_update, s.cur AS currency_from, COUNT(*) AS done_ops,
       COUNT(cb.operation_id) AS charged_back, COUNT(cb.operation_id) / COUNT(*) AS rate
FROM settled s LEFT JOIN cb USING (operation_id)
GROUP BY 1, 2
