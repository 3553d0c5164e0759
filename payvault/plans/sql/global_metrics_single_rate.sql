-- Single-rate mart: one rate (the newest eligible one) for every rated currency.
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
), last_done AS (
    SELECT currency_from, MAX(date_update) AS last_done FROM g GROUP BY 1
), eligible AS (
    SELECT r.currency_code, r.date_update, r.currency_with_div
    FROM stg_currencies r
    JOIN last_done l ON l.currency_from = r.currency_code
    WHERE r.currency_code_with = '420' AND CAST(r.date_update AS DATE) <= l.last_done
), best AS (
    SELECT currency_with_div AS rate FROM eligible
    ORDER BY date_update DESC, currency_with_div DESC
    LIMIT 1
)
SELECT g.date_update,
       g.currency_from,
       CAST(ROUND(CAST(g.pos_amount AS DECIMAL(18, 0)) * best.rate, 0) AS BIGINT) AS amount_total,
       g.cnt_transactions,
       g.cnt_transactions / g.cnt_accounts AS avg_transactions_per_account,
       g.cnt_accounts AS cnt_accounts_make_transactions
FROM g, best
WHERE g.pos_rows > 0 AND g.currency_from IN (SELECT currency_code FROM eligible)
