-- Delivery statistics of landing per type and sent day.
WITH k AS (
    SELECT object_type, CAST(sent_dttm AS DATE) AS sent_date, object_id, sent_dttm,
           COUNT(*) AS deliveries, COUNT(DISTINCT payload) AS payloads
    FROM landing_messages
    GROUP BY 1, 2, 3, 4
)
SELECT object_type, sent_date, SUM(deliveries) AS deliveries, COUNT(*) AS messages,
       SUM(deliveries) - SUM(payloads) AS exact_repeats, COUNT(*) FILTER (WHERE payloads > 1) AS conflicting
FROM k
GROUP BY 1, 2
