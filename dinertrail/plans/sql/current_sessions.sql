SELECT * FROM order_sessions
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY snapshot_date DESC, session_status DESC NULLS LAST, customer_count DESC NULLS LAST
) = 1
