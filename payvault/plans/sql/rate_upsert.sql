-- Current rate per pair: newest date_update, then highest rate, then highest id.
SELECT currency_code, currency_code_with,
       FIRST(currency_with_div ORDER BY date_update DESC, currency_with_div DESC, id DESC) AS rate,
       MAX(date_update) AS date_update,
       FIRST(id ORDER BY date_update DESC, currency_with_div DESC, id DESC) AS updated_id
FROM stg_currencies
GROUP BY 1, 2
