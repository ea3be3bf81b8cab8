SELECT event_seq, datetime, event_name, user_pseudo_id, user_id, device_category, uri, ga_session_id,
       engagement_time_msec, order_id_filled
FROM {{stitched_events}}
WHERE run = 'whole' AND in_audience
