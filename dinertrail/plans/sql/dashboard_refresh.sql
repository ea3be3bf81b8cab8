WITH dated AS (
    SELECT * REPLACE (regexp_replace(store_id, '^([0-9]+)\.0$', '\1') AS store_id), datetime::DATE AS event_date
    FROM {{cleaned_events}}
)
SELECT ['day_store', 'day', 'store', 'all'][1 + grouping(event_date, store_id)] AS grain, event_date, store_id,
       count(DISTINCT user_pseudo_id) FILTER (step = 'session_start') AS scanned,
       count(DISTINCT user_pseudo_id) FILTER (step = 'menus') AS saw_menus,
       count(DISTINCT user_pseudo_id) FILTER (step = 'tab') AS saw_tab,
       count(DISTINCT user_pseudo_id) FILTER (step = 'payment/approval') AS reached_payment,
       (scanned - reached_payment) / nullif(scanned, 0) AS attrition, count(DISTINCT order_id) AS orders,
       coalesce(sum(engagement_time_msec), 0)::BIGINT AS engagement_msec
FROM dated
GROUP BY CUBE (event_date, store_id)
HAVING count(*) > 0
