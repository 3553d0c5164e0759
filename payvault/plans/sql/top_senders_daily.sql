-- Ten biggest senders of value in '420' per day.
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
act AS (
    SELECT account_number_from AS account_number, d AS date_update,
           COUNT(*) AS sent_rows,
           CAST(ROUND(COALESCE(SUM(CAST(amount AS DECIMAL(18, 0)) * rate) FILTER (WHERE amount > 0), 0), 0) AS BIGINT) AS sent_amount_420
    FROM rated WHERE status = 'done'
    GROUP BY 1, 2
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY date_update ORDER BY sent_amount_420 DESC, account_number) AS rank
    FROM act WHERE sent_amount_420 > 0
)
SELECT date_update, CAST(rank AS INTEGER) AS rank, account_number, sent_amount_420, sent_rows
FROM ranked WHERE rank <= 10
