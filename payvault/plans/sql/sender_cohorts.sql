-- Sender cohorts by first settling day.
WITH a AS (
    SELECT DISTINCT account_number_from AS acc, CAST(transaction_dt AS DATE) AS d
    FROM stg_transactions WHERE status = 'done' AND amount > 0
), c AS (SELECT acc, MIN(d) AS cohort_date FROM a GROUP BY 1),
sizes AS (SELECT cohort_date, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_date, CAST(a.d - c.cohort_date AS INTEGER) AS day_offset, sizes.cohort_size, COUNT(*) AS active
FROM a JOIN c USING (acc) JOIN sizes USING (cohort_date)
GROUP BY 1, 2, 3
