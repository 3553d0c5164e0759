-- Rate arrival and staleness per traded currency and calendar day.
WITH cur AS (
    SELECT DISTINCT lpad(CAST(currency_code AS VARCHAR), 3, '0') AS c FROM stg_transactions
), cs AS (SELECT c FROM cur WHERE c <> '420'),
days AS (
    SELECT CAST(unnest(generate_series(MIN(transaction_dt)::DATE, MAX(transaction_dt)::DATE, INTERVAL 1 DAY)) AS DATE) AS d
    FROM stg_transactions
), r AS (
    SELECT DISTINCT currency_code AS c, CAST(date_update AS DATE) AS rd FROM stg_currencies WHERE currency_code_with = '420'
)
SELECT cs.c AS currency_code, days.d AS date_update,
       EXISTS (SELECT 1 FROM r WHERE r.c = cs.c AND r.rd = days.d) AS has_rate,
       CAST(days.d - (SELECT MAX(rd) FROM r WHERE r.c = cs.c AND r.rd <= days.d) AS INTEGER) AS days_since_rate
FROM cs, days
