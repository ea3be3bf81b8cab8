SELECT user_pseudo_id, row_id, datetime, step, label, session_status
FROM {{cleaned_events}}
QUALIFY event_no = max(event_no) OVER (PARTITION BY user_pseudo_id)
