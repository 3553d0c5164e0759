-- Country hub: every exact country text, first seen on its earliest day.
SELECT md5(country) AS hk_country_pk, country AS country_name,
       CAST(MIN(CAST(transaction_dt AS DATE)) AS TIMESTAMPTZ) AS load_dt, 'kafka-pg' AS load_src
FROM stg_transactions GROUP BY country
