-- Every event with its declared parameters as typed columns.
WITH typed AS (
    SELECT event_seq, param_key,
           coalesce(string_value, int_value::VARCHAR) AS text,
           coalesce(
               CASE WHEN regexp_full_match(string_value, '-?[0-9]+(\.0)?')
                    THEN try_cast(split_part(string_value, '.', 1) AS BIGINT) END,
               int_value,
               CASE WHEN float_value = floor(float_value) THEN try_cast(float_value AS BIGINT) END,
               CASE WHEN double_value = floor(double_value) THEN try_cast(double_value AS BIGINT) END
           ) AS number
    FROM {{params_to_map}}
), pivoted AS (
    SELECT event_seq,
           max(text) FILTER (param_key = 'page_location') AS page_location,
           max(text) FILTER (param_key = 'page_referrer') AS page_referrer,
           max(number) FILTER (param_key = 'ga_session_id') AS ga_session_id,
           max(number) FILTER (param_key = 'ga_session_number') AS ga_session_number,
           max(number) FILTER (param_key = 'engagement_time_msec') AS engagement_time_msec,
           max(number) FILTER (param_key = 'myCurrentOrderId') AS current_order_id,
           max(text) FILTER (param_key = 'Click_1') AS click_1,
           max(text) FILTER (param_key = 'Click_2') AS click_2,
           max(text) FILTER (param_key = 'Click_3') AS click_3,
           max(text) FILTER (param_key = 'Click_4') AS click_4,
           max(text) FILTER (param_key = 'Click_5') AS click_5
    FROM typed
    GROUP BY event_seq
)
SELECT event_seq, make_timestamp(event_timestamp) AS datetime, event_name, user_pseudo_id, user_id,
       device.category AS device_category, pivoted.* EXCLUDE (event_seq)
FROM raw_events LEFT JOIN pivoted USING (event_seq)
