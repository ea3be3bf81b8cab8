SELECT user_pseudo_id, ga_session_id, min(datetime) AS started, max(datetime) AS ended, count(*) AS events,
       count(*) FILTER (event_name = 'Click') AS click_count,
       coalesce(sum(engagement_time_msec), 0)::BIGINT AS engagement_msec,
       count(DISTINCT current_order_id) AS orders,
       count(*) FILTER (event_name = 'session_start') > 0 AS scanned,
       first(uri ORDER BY datetime NULLS LAST, event_seq) AS landing_uri,
       last(uri ORDER BY datetime NULLS LAST, event_seq) AS exit_uri
FROM {{classified_events}}
WHERE on_site AND user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
GROUP BY user_pseudo_id, ga_session_id
