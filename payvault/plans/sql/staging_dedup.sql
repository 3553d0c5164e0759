-- Staged rows equal apart from id, reduced to the lowest id.
SELECT MIN(id) AS id, operation_id, account_number_from, account_number_to, currency_code, country, status,
       transaction_type, amount, transaction_dt, COUNT(*) AS repeats
FROM stg_transactions
GROUP BY ALL
