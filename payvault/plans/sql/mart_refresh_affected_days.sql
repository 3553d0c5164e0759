-- Mart groups touched by transactions or rates in the upper half of each table's ids.
WITH tx AS (
    SELECT *, CAST(transaction_dt AS DATE) AS d, lpad(CAST(currency_code AS VARCHAR), 3, '0') AS cur
    FROM stg_transactions
),
p AS (SELECT MAX(id) // 2 AS p FROM stg_transactions),
q AS (SELECT MAX(id) // 2 AS q FROM stg_currencies),
nr AS (
    SELECT currency_code AS c, MIN(CAST(date_update AS DATE)) AS from_day
    FROM stg_currencies WHERE id > (SELECT q FROM q) AND currency_code_with = '420' GROUP BY 1
)
SELECT d AS date_update, cur AS currency_from FROM tx WHERE id > (SELECT p FROM p)
UNION
SELECT DISTINCT tx.d, tx.cur FROM tx JOIN nr ON nr.c = tx.cur AND tx.d >= nr.from_day
