WITH counted AS (
    SELECT order_id, coalesce(o.n, 0) AS status_rows, coalesce(s.n, 0) AS session_rows, coalesce(e.n, 0) AS event_rows,
           CASE WHEN status_rows = 0 THEN 1 ELSE status_rows * greatest(session_rows, 1) END AS fan_out,
           CASE WHEN status_rows = 0 THEN 'no_order'
                WHEN fan_out > 1 THEN 'repeated'
                WHEN session_rows = 0 THEN 'no_session' END AS problem
    FROM (SELECT order_id, count(*) AS n FROM order_status GROUP BY 1) AS o
    FULL JOIN (SELECT order_id, count(*) AS n FROM order_sessions GROUP BY 1) AS s USING (order_id)
    FULL JOIN (SELECT current_order_id AS order_id, count(*) AS n FROM {{flatten_params}} GROUP BY 1) AS e USING (order_id)
)
SELECT * FROM counted WHERE order_id IS NOT NULL AND problem IS NOT NULL
