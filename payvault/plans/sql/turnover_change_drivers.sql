-- Day-over-day change of converted turnover per currency and type.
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
v AS (
    SELECT d, cur, transaction_type AS t,
           CAST(ROUND(CAST(SUM(amount) AS DECIMAL(18, 0)) * ANY_VALUE(rate), 0) AS BIGINT) AS v
    FROM rated WHERE status = 'done' AND amount > 0 AND rate IS NOT NULL
    GROUP BY 1, 2, 3
), days AS (
    SELECT DISTINCT d FROM tx WHERE d > (SELECT MIN(d) FROM tx)
), keys AS (
    SELECT d, cur, t FROM v
    UNION
    SELECT CAST(d + INTERVAL 1 DAY AS DATE), cur, t FROM v
), j AS (
    SELECT k.d, k.cur, k.t, COALESCE(a.v, 0) AS turnover, COALESCE(a.v, 0) - COALESCE(b.v, 0) AS delta
    FROM keys k
    JOIN days ON days.d = k.d
    LEFT JOIN v a ON a.d = k.d AND a.cur = k.cur AND a.t = k.t
    LEFT JOIN v b ON b.d = CAST(k.d - INTERVAL 1 DAY AS DATE) AND b.cur = k.cur AND b.t = k.t
)
SELECT d AS date_update, cur AS currency_from, t AS transaction_type, turnover, delta,
       CASE WHEN SUM(delta) OVER (PARTITION BY d) <> 0 THEN delta / SUM(delta) OVER (PARTITION BY d) END AS share
FROM j
