WITH fates AS (
    SELECT source_file, 'off_site' AS fate FROM {{classified_events}} WHERE NOT on_site
    UNION ALL
    SELECT source_file,
           CASE WHEN user_pseudo_id IS NULL THEN 'no_visitor'
                WHEN device_category IS DISTINCT FROM 'mobile' THEN 'other_device'
                WHEN NOT in_audience THEN 'not_a_diner'
                WHEN order_id_filled IS NULL THEN 'no_order_id'
                WHEN memberships IS NULL THEN 'unlisted_order'
                WHEN memberships = 0 THEN 'unknown_membership'
                WHEN count(CASE WHEN event_name = 'session_start' AND in_audience AND memberships > 0 THEN 1 END)
                     OVER (PARTITION BY user_pseudo_id) = 0 THEN 'no_scan'
                ELSE 'usable' END
    FROM {{stitched_events}}
    LEFT JOIN (SELECT order_id, count(member_type) AS memberships FROM order_status GROUP BY order_id) ON order_id = order_id_filled
    WHERE run = 'whole'
)
SELECT source_file, fate, count(*) AS events, count(*) / sum(count(*)) OVER (PARTITION BY source_file) AS share
FROM fates
GROUP BY source_file, fate
