SELECT * EXCLUDE (run, source_file) FROM {{enriched_events}} WHERE run = 'whole'
