SELECT row_id, make_timestamp(epoch_us(datetime)) AS datetime, event_name, user_pseudo_id, order_id, copies
FROM (SELECT * EXCLUDE (row_id), min(row_id) AS row_id, count(*) AS copies FROM warehouse_events GROUP BY ALL)
