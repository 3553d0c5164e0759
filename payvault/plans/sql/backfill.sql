-- Backfill over the whole transaction range: the mart rows of every day.
WITH done AS (
    SELECT CAST(transaction_dt AS DATE) AS date_update,
           lpad(CAST(currency_code AS VARCHAR), 3, '0') AS currency_from,
           amount,
           account_number_from
    FROM stg_transactions
    WHERE status = 'done'
), g AS (
    SELECT date_update, currency_from,
           SUM(CASE WHEN amount > 0 THEN amount END) AS pos_amount,
           COUNT(CASE WHEN amount > 0 THEN 1 END) AS pos_rows,
           COUNT(*) AS cnt_transactions,
           COUNT(DISTINCT CASE WHEN amount > 0 THEN account_number_from END) AS cnt_accounts
    FROM done
    GROUP BY 1, 2
), r AS (
    SELECT currency_code, CAST(date_update AS DATE) AS rd, date_update, currency_with_div
    FROM stg_currencies
    WHERE currency_code_with = '420'
), rated AS (
    SELECT g.*,
           CASE WHEN g.currency_from = '420' THEN CAST(1 AS DECIMAL(18, 8))
                ELSE (SELECT r.currency_with_div FROM r
                      WHERE r.currency_code = g.currency_from AND r.rd <= g.date_update
                      ORDER BY r.date_update DESC, r.currency_with_div DESC
                      LIMIT 1)
           END AS rate
    FROM g
    WHERE pos_rows > 0
)
SELECT date_update,
       currency_from,
       CAST(ROUND(CAST(pos_amount AS DECIMAL(18, 0)) * rate, 0) AS BIGINT) AS amount_total,
       cnt_transactions,
       cnt_transactions / cnt_accounts AS avg_transactions_per_account,
       cnt_accounts AS cnt_accounts_make_transactions
FROM rated
WHERE rate IS NOT NULL
