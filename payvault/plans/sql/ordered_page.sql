-- First page (100,000 rows) of the first sent day's TRANSACTION messages in id order.
WITH d AS (SELECT MIN(CAST(sent_dttm AS DATE)) AS d FROM landing_messages WHERE object_type = 'TRANSACTION'),
s AS (
    SELECT row_number() OVER (ORDER BY id) AS pos, id, object_id, sent_dttm, payload
    FROM landing_messages, d WHERE object_type = 'TRANSACTION' AND CAST(sent_dttm AS DATE) = d.d
)
SELECT * FROM s WHERE pos <= 100000
