-- Rate satellite: distinct rate rows under both currency keys.
SELECT DISTINCT md5(currency_code) AS hk_h_currency, md5(currency_code_with) AS hk_h_currency_with,
       currency_with_div AS div, date_update, CAST(CAST(date_update AS DATE) AS TIMESTAMPTZ) AS load_dt, 'kafka-pg' AS load_src
FROM stg_currencies
