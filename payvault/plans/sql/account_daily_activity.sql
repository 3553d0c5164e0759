-- Per account and day: Done rows sent/received and positive value in '420'.
WITH eff AS (
    SELECT currency_code AS c, CAST(date_update AS DATE) AS rd,
           FIRST(currency_with_div ORDER BY date_update DESC, currency_with_div DESC) AS rate
    FROM stg_currencies
    WHERE currency_code_with = '420'
    GROUP BY 1, 2
), tx AS (
    SELECT *, CAST(transaction_dt AS DATE) AS d, lpad(CAST(currency_code AS VARCHAR), 3, '0') AS cur
    FROM stg_transactions
), rated AS (
    SELECT tx.*, CASE WHEN tx.cur = '420' THEN CAST(1 AS DECIMAL(18, 8)) ELSE eff.rate END AS rate
    FROM tx ASOF LEFT JOIN eff ON eff.c = tx.cur AND tx.d >= eff.rd
),
roles AS (
    SELECT account_number_from AS account_number, d, 's' AS role, amount, rate FROM rated WHERE status = 'done'
    UNION ALL
    SELECT account_number_to, d, 'r', amount, rate FROM rated WHERE status = 'done'
)
SELECT account_number, d AS date_update,
       COUNT(*) FILTER (WHERE role = 's') AS sent_rows,
       COUNT(*) FILTER (WHERE role = 'r') AS received_rows,
       CAST(ROUND(COALESCE(SUM(CAST(amount AS DECIMAL(18, 0)) * rate) FILTER (WHERE role = 's' AND amount > 0), 0), 0) AS BIGINT) AS sent_amount_420,
       CAST(ROUND(COALESCE(SUM(CAST(amount AS DECIMAL(18, 0)) * rate) FILTER (WHERE role = 'r' AND amount > 0), 0), 0) AS BIGINT) AS received_amount_420
FROM roles
GROUP BY 1, 2
