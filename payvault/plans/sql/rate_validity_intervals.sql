-- Effective daily rate per pair as validity intervals.
WITH e AS (
    SELECT currency_code, currency_code_with, CAST(date_update AS DATE) AS valid_from,
           FIRST(currency_with_div ORDER BY date_update DESC, currency_with_div DESC) AS rate
    FROM stg_currencies GROUP BY 1, 2, 3
)
SELECT currency_code, currency_code_with, valid_from,
       LEAD(valid_from) OVER (PARTITION BY currency_code, currency_code_with ORDER BY valid_from) AS valid_to,
       rate
FROM e
