-- Status of each operation at the end of every day from its first event on.
WITH days AS (
    SELECT CAST(unnest(generate_series(MIN(transaction_dt)::DATE, MAX(transaction_dt)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
    FROM stg_transactions
), f AS (SELECT operation_id, MIN(transaction_dt)::DATE AS first_day FROM stg_transactions GROUP BY 1),
grid AS (SELECT f.operation_id, days.day FROM f JOIN days ON days.day >= f.first_day),
ev AS (SELECT operation_id, status, transaction_dt, transaction_dt::DATE AS d FROM stg_transactions)
SELECT g.operation_id, g.day,
       FIRST(ev.status ORDER BY ev.transaction_dt DESC, ev.status DESC) AS status,
       MAX(ev.transaction_dt) AS status_dt
FROM grid g JOIN ev ON ev.operation_id = g.operation_id AND ev.d <= g.day
GROUP BY 1, 2
