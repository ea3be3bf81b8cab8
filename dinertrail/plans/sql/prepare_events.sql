SELECT event_seq, source_file, datetime, event_name, user_pseudo_id, user_id, visit_login_page, device_category,
       page_location, page_referrer, uri, ga_session_id, ga_session_number, engagement_time_msec, current_order_id,
       order_id_filled, click_1, click_2, click_3, click_4, click_5
FROM {{stitched_events}}
WHERE run = 'whole'
