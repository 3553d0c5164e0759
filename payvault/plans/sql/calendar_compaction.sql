-- Staging rows per calendar partition as of the last transaction day (1 active month, 1 active year).
WITH a AS (SELECT MAX(CAST(transaction_dt AS DATE)) AS a FROM stg_transactions),
d AS (
    SELECT 'stg_transactions' AS table_name, CAST(transaction_dt AS DATE) AS d FROM stg_transactions
    UNION ALL
    SELECT 'stg_currencies', CAST(date_update AS DATE) FROM stg_currencies
), g AS (
    SELECT table_name, d,
           CASE WHEN year(a.a) - year(d) >= 1 THEN 'year'
                WHEN (year(a.a) * 12 + month(a.a)) - (year(d) * 12 + month(d)) >= 1 THEN 'month'
                ELSE 'day' END AS grain
    FROM d, a
)
SELECT table_name,
       CASE grain WHEN 'year' THEN CAST(date_trunc('year', d) AS DATE)
                  WHEN 'month' THEN CAST(date_trunc('month', d) AS DATE) ELSE d END AS partition_start,
       grain, COUNT(*) AS rows
FROM g GROUP BY 1, 2, 3
