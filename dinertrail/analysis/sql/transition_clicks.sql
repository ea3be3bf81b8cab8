SELECT row_id, session_status, label, engagement_time_msec, coalesce(engagement_time_msec, 0) AS engagement_msec
FROM {{cleaned_events}}
WHERE regexp_matches(label, 'btn_to|btn-from|btn_back_from', 'i')
