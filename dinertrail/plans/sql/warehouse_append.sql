SELECT make_timestamp(epoch_us(datetime))::DATE AS event_date, count(*) AS row_count,
       count(DISTINCT user_pseudo_id) AS visitors, count(DISTINCT order_id) AS orders,
       coalesce(sum(engagement_time_msec), 0)::BIGINT AS engagement_msec
FROM warehouse_events
GROUP BY event_date
