-- As-of rate into '420' for every staged transaction row.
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
)
SELECT id, cur AS currency_from, rate FROM rated
