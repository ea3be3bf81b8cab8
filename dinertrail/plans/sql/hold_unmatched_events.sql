WITH waiting AS (
    SELECT event_seq, raw.source_file, export_date, order_id_filled AS order_id,
           CASE WHEN first_listed IS NOT NULL THEN greatest(export_date, first_listed) END AS released_on
    FROM (SELECT event_seq, order_id_filled FROM {{stitched_events}} WHERE run = 'file' AND in_audience)
    JOIN raw_events AS raw USING (event_seq)
    LEFT JOIN (SELECT order_id, min(snapshot_date) AS first_listed FROM order_status GROUP BY order_id) AS listed
        ON listed.order_id = order_id_filled
    WHERE order_id_filled IS NOT NULL
)
SELECT waiting.*, (released_on - export_date)::INTEGER AS wait_days, snapshot_date AS listing_date,
       customer_id, o.order_status, member_type
FROM waiting LEFT JOIN order_status AS o ON o.order_id = waiting.order_id AND snapshot_date <= released_on
QUALIFY row_number() OVER (
    PARTITION BY event_seq
    ORDER BY snapshot_date DESC, customer_id DESC NULLS LAST, o.order_status DESC NULLS LAST, login DESC NULLS LAST,
             member_type DESC NULLS LAST, store_id DESC NULLS LAST
) = 1
