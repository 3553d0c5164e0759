-- Transaction CSV lines that load, typed by the staging rules.
WITH l AS (
    SELECT file, line_no, line,
           CASE WHEN regexp_full_match(',' || line, '(,("(?:[^"]|"")*"|[^",][^,]*|))*')
                THEN list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",][^,]*|)', 1),
                                    lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END)
           END AS f
    FROM copy_lines WHERE starts_with(file, 'transactions/')
), t AS (
    SELECT file, line_no, f,
           CASE WHEN regexp_full_match(f[4], '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(f[4]) END AS operation_id,
           CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN TRY_CAST(f[9] AS BIGINT) END AS account_number_from,
           CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS account_number_to,
           CASE WHEN regexp_full_match(f[5], '[0-9]{1,3}') THEN lpad(f[5], 3, '0') END AS currency_code,
           f[3] AS country, f[2] AS status, f[7] AS transaction_type,
           CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS amount,
           CASE WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN CAST(try_strptime(substr(f[6], 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END AS transaction_dt
    FROM l WHERE f IS NOT NULL AND len(f) = 9
)
SELECT file, line_no, operation_id, account_number_from, account_number_to, currency_code, country, status,
       transaction_type, amount, transaction_dt
FROM t
WHERE operation_id IS NOT NULL AND account_number_from IS NOT NULL AND account_number_to IS NOT NULL
  AND currency_code IS NOT NULL AND amount IS NOT NULL AND transaction_dt IS NOT NULL
  AND country <> '' AND status <> '' AND transaction_type <> '' AND length(country) <= 300
