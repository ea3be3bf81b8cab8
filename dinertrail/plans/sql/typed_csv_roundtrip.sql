-- CSV cannot tell empty text from a missing value. Everything else comes back as it was.
SELECT row_id, make_timestamp(epoch_us(datetime)) AS datetime,
       nullif(COLUMNS(['event_name', 'user_pseudo_id', 'page_location', 'page_referrer']), ''),
       engagement_time_msec, order_id,
       nullif(COLUMNS(['customer_id', 'order_status', 'login_status', 'session_status']), ''),
       customer_count,
       nullif(COLUMNS(['css_path', 'ga_session_number', 'uri', 'member_type', 'store_id']), ''),
       engagement_msec_total, nullif(css_path_labeled, '') AS css_path_labeled
FROM warehouse_events
