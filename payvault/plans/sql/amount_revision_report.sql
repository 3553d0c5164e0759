-- Operations whose amount, currency or parties change between events.
SELECT operation_id,
       COUNT(DISTINCT amount) AS n_amounts, COUNT(DISTINCT currency_code) AS n_currencies,
       COUNT(DISTINCT account_number_from) AS n_senders, COUNT(DISTINCT account_number_to) AS n_receivers,
       FIRST(amount ORDER BY transaction_dt, amount) AS first_amount,
       FIRST(amount ORDER BY transaction_dt DESC, amount DESC) AS last_amount
FROM stg_transactions
GROUP BY 1
HAVING COUNT(DISTINCT amount) > 1 OR COUNT(DISTINCT currency_code) > 1
    OR COUNT(DISTINCT account_number_from) > 1 OR COUNT(DISTINCT account_number_to) > 1
