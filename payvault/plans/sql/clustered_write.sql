-- The clustered table holds exactly the staged rows.
SELECT * FROM stg_transactions
