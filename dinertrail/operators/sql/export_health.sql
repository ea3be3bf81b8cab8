SELECT source_file, count(*) AS row_count, count(DISTINCT user_pseudo_id) AS visitors,
       count(*) FILTER (event_timestamp IS NULL) AS untimed_rows,
       count(*) FILTER (delay > 0) AS late_rows, max(delay)::INTEGER AS max_delay_days,
       count(*) FILTER (event_seq NOT IN (SELECT event_seq FROM {{first_deliveries}})) AS repeated_rows
FROM (SELECT *, export_date - make_timestamp(event_timestamp)::DATE AS delay FROM raw_events)
GROUP BY source_file
