-- Whole-period value received minus sent per account, in '420'.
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
ok AS (SELECT * FROM rated WHERE status = 'done' AND amount > 0 AND rate IS NOT NULL),
roles AS (
    SELECT account_number_from AS account_number, 's' AS role, CAST(amount AS DECIMAL(18, 0)) * rate AS v FROM ok
    UNION ALL
    SELECT account_number_to, 'r', CAST(amount AS DECIMAL(18, 0)) * rate FROM ok
), s AS (
    SELECT account_number,
           CAST(ROUND(COALESCE(SUM(v) FILTER (WHERE role = 's'), 0), 0) AS BIGINT) AS sent_420,
           CAST(ROUND(COALESCE(SUM(v) FILTER (WHERE role = 'r'), 0), 0) AS BIGINT) AS received_420
    FROM roles GROUP BY 1
)
SELECT account_number, sent_420, received_420, received_420 - sent_420 AS net_420 FROM s
