-- New ids in (sent_dttm, object_id, id) order, starting after 0.
SELECT id, row_number() OVER (ORDER BY sent_dttm, object_id, id) AS new_id FROM landing_messages
