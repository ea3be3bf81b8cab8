SELECT order_id_filled AS order_id, count(*) AS events, count(DISTINCT user_pseudo_id) AS visitors,
       coalesce(sum(engagement_time_msec), 0)::BIGINT AS engagement_msec_total,
       min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM {{stitched_events}}
WHERE run = 'whole' AND in_audience AND order_id_filled IN (SELECT order_id FROM order_status)
GROUP BY order_id_filled
