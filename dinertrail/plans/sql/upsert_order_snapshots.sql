WITH current_listings AS (
    SELECT * FROM order_status AS o
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY snapshot_date DESC, customer_id DESC NULLS LAST, o.order_status DESC NULLS LAST, login DESC NULLS LAST,
                 member_type DESC NULLS LAST, store_id DESC NULLS LAST
    ) = 1
)
SELECT order_id, customer_id, order_status, login, member_type, store_id, o.snapshot_date AS status_date,
       session_status, customer_count, s.snapshot_date AS session_date
FROM current_listings AS o FULL JOIN {{current_sessions}} AS s USING (order_id)
