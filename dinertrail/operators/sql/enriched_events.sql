-- Stage three for both runs of stitched_events.
WITH audience AS (
    SELECT *, CASE WHEN event_name = 'Click' THEN uri || '||' ELSE '' END
              || concat(click_5, click_4, click_3, click_2, click_1) AS css_path
    FROM {{stitched_events}}
    WHERE in_audience
)
SELECT run, event_seq, source_file, datetime, event_name, user_pseudo_id, page_location, page_referrer,
       engagement_time_msec, o.order_id, customer_id, o.order_status, login AS login_status, session_status,
       customer_count, css_path, ga_session_number::VARCHAR AS ga_session_number, uri, member_type,
       regexp_replace(store_id, '^([0-9]+)\.0$', '\1') AS store_id,
       CASE WHEN o.order_id IS NOT NULL
            THEN coalesce(sum(engagement_time_msec) OVER (PARTITION BY run, scope, o.order_id), 0)::BIGINT
       END AS engagement_msec_total,
       CASE WHEN event_name = 'Click' THEN coalesce(click_label, css_path) END AS css_path_labeled
FROM audience
LEFT JOIN (FROM {{rule_matches}} WHERE wins) USING (css_path)
LEFT JOIN order_status AS o ON o.order_id = order_id_filled
LEFT JOIN order_sessions AS s ON s.order_id = o.order_id
