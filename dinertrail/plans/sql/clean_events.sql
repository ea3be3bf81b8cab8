SELECT row_id, event_no, * EXCLUDE (row_id, event_no, step, label, outcome) FROM {{cleaned_events}}
