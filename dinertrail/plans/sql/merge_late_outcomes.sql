SELECT row_id, order_id, s.session_status, s.customer_count,
       e.session_status IS DISTINCT FROM s.session_status OR e.customer_count IS DISTINCT FROM s.customer_count AS changed
FROM warehouse_events AS e JOIN {{current_sessions}} AS s USING (order_id)
UNION ALL
SELECT row_id, order_id, session_status, customer_count, false
FROM warehouse_events ANTI JOIN order_sessions USING (order_id)
