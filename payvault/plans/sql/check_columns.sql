-- Nulls per column and over-long values per rule in the staging tables.
SELECT 'stg_transactions' AS table_name, c AS column_name, r AS rule, v AS violations FROM (
    SELECT unnest([
        {'c': 'id', 'r': 'null', 'v': COUNT(*) FILTER (WHERE id IS NULL)},
        {'c': 'operation_id', 'r': 'null', 'v': COUNT(*) FILTER (WHERE operation_id IS NULL)},
        {'c': 'account_number_from', 'r': 'null', 'v': COUNT(*) FILTER (WHERE account_number_from IS NULL)},
        {'c': 'account_number_to', 'r': 'null', 'v': COUNT(*) FILTER (WHERE account_number_to IS NULL)},
        {'c': 'currency_code', 'r': 'null', 'v': COUNT(*) FILTER (WHERE currency_code IS NULL)},
        {'c': 'country', 'r': 'null', 'v': COUNT(*) FILTER (WHERE country IS NULL)},
        {'c': 'country', 'r': 'longer_than_300', 'v': COUNT(*) FILTER (WHERE length(country) > 300)},
        {'c': 'country', 'r': 'longer_than_200', 'v': COUNT(*) FILTER (WHERE length(country) > 200)},
        {'c': 'status', 'r': 'null', 'v': COUNT(*) FILTER (WHERE status IS NULL)},
        {'c': 'transaction_type', 'r': 'null', 'v': COUNT(*) FILTER (WHERE transaction_type IS NULL)},
        {'c': 'amount', 'r': 'null', 'v': COUNT(*) FILTER (WHERE amount IS NULL)},
        {'c': 'transaction_dt', 'r': 'null', 'v': COUNT(*) FILTER (WHERE transaction_dt IS NULL)}
    ], recursive := true) FROM stg_transactions
)
UNION ALL
SELECT 'stg_currencies', c, r, v FROM (
    SELECT unnest([
        {'c': 'id', 'r': 'null', 'v': COUNT(*) FILTER (WHERE id IS NULL)},
        {'c': 'currency_code_with', 'r': 'null', 'v': COUNT(*) FILTER (WHERE currency_code_with IS NULL)},
        {'c': 'currency_code_with', 'r': 'longer_than_3', 'v': COUNT(*) FILTER (WHERE length(currency_code_with) > 3)},
        {'c': 'currency_code', 'r': 'null', 'v': COUNT(*) FILTER (WHERE currency_code IS NULL)},
        {'c': 'currency_code', 'r': 'longer_than_3', 'v': COUNT(*) FILTER (WHERE length(currency_code) > 3)},
        {'c': 'currency_with_div', 'r': 'null', 'v': COUNT(*) FILTER (WHERE currency_with_div IS NULL)},
        {'c': 'date_update', 'r': 'null', 'v': COUNT(*) FILTER (WHERE date_update IS NULL)}
    ], recursive := true) FROM stg_currencies
)
