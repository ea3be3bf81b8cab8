SELECT event_seq, source_file, datetime::DATE AS event_date, * EXCLUDE (run, event_seq, source_file)
FROM {{enriched_events}}
WHERE run = 'whole'
