WITH latest AS (
    SELECT *, coalesce(sum(engagement_time_msec) OVER (PARTITION BY order_id), 0) AS engagement
    FROM {{cleaned_events}}
    WHERE order_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY order_id)
), segmented AS (
    SELECT outcome, engagement, unnest(['member_type', 'login_status', 'customer_count', 'store_id']) AS dimension,
           unnest([member_type, login_status, customer_count::VARCHAR,
                   regexp_replace(store_id, '^([0-9]+)\.0$', '\1')]) AS segment
    FROM latest
)
SELECT dimension, segment, count(*) AS orders, count(*) FILTER (outcome = 'Success') AS succeeded,
       count(*) FILTER (outcome = 'Failed') AS failed, failed / nullif(succeeded + failed, 0) AS failure_rate,
       avg(engagement) AS mean_order_msec
FROM segmented
GROUP BY dimension, segment
