-- Settled turnover per UTC day and currency in minor units.
SELECT CAST(transaction_dt AS DATE) AS date_update,
       lpad(CAST(currency_code AS VARCHAR), 3, '0') AS currency_from,
       SUM(amount) AS amount_total,
       COUNT(*) AS cnt_rows,
       COUNT(DISTINCT account_number_from) AS cnt_accounts
FROM stg_transactions
WHERE status = 'done' AND amount > 0
GROUP BY 1, 2
