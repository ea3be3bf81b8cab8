SELECT event_seq, source_file, concat_ws(',',
    CASE WHEN event_timestamp IS NULL THEN 'no_timestamp' END,
    CASE WHEN flat.user_pseudo_id IS NULL THEN 'no_visitor' END,
    CASE WHEN coalesce(len(event_params), 0) = 0 THEN 'no_params' END,
    CASE WHEN page_location IS NULL THEN 'no_location' END,
    CASE WHEN device_category IS NULL THEN 'no_device' END,
    CASE WHEN ga_session_id IS NULL THEN 'no_session' END,
    CASE WHEN current_order_id IS NULL
          AND event_seq IN (SELECT event_seq FROM {{params_to_map}} WHERE param_key = 'myCurrentOrderId')
         THEN 'bad_order_id' END
) AS reasons
FROM raw_events JOIN {{flatten_params}} AS flat USING (event_seq)
WHERE reasons <> ''
