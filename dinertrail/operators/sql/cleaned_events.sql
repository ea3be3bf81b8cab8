-- What the analyses read, with each row's funnel step, label, place in its timeline and the outcome of its order.
SELECT *, CASE WHEN event_name = 'session_start' THEN event_name ELSE uri END AS step, css_path_labeled AS label,
       row_number() OVER (PARTITION BY user_pseudo_id ORDER BY datetime NULLS LAST, row_id) AS event_no,
       CASE WHEN order_id IS NOT NULL
            THEN first_value(session_status) OVER (PARTITION BY order_id ORDER BY row_id DESC) END AS outcome
FROM {{modified_events}}
WHERE user_pseudo_id IN (SELECT user_pseudo_id FROM {{modified_events}} WHERE event_name = 'session_start')
