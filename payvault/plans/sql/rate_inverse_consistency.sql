-- Days where a pair's rate and its inverse disagree by more than half a percent.
WITH e AS (
    SELECT currency_code AS a, currency_code_with AS b, CAST(date_update AS DATE) AS d,
           FIRST(currency_with_div ORDER BY date_update DESC, currency_with_div DESC) AS rate
    FROM stg_currencies GROUP BY 1, 2, 3
)
SELECT x.d AS date_update, x.a AS currency_a, x.b AS currency_b, CAST(x.rate * y.rate AS DOUBLE) AS product
FROM e x JOIN e y ON x.d = y.d AND x.a = y.b AND x.b = y.a
WHERE x.a < x.b AND ABS(x.rate * y.rate - 1) > 0.005
