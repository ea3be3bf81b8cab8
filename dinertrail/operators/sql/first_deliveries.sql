-- The earliest delivery of every distinct event.
SELECT min(event_seq) AS event_seq, event_timestamp, event_name, event_params, user_id, user_pseudo_id, device
FROM raw_events
GROUP BY ALL
