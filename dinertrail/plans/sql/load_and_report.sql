WITH exports AS (
    SELECT source_file, date_trunc('week', min(export_date))::DATE AS week FROM raw_events GROUP BY source_file
), weeks AS (
    SELECT DISTINCT week AS load_week FROM exports
), stored AS (
    SELECT load_week, week, event_seq, datetime, event_name, user_pseudo_id, uri, member_type, session_status
    FROM {{stitched_events}}
    JOIN exports USING (source_file)
    JOIN weeks ON week <= load_week
    LEFT JOIN {{upsert_order_snapshots}} ON order_id = order_id_filled
    WHERE run = 'file' AND in_audience
), known AS (
    SELECT *, CASE WHEN event_name = 'session_start' THEN event_name
                   WHEN uri LIKE '?%' OR uri LIKE 'payment%' THEN 'payment/approval'
                   ELSE uri END AS step,
           row_number() OVER (
               PARTITION BY load_week, user_pseudo_id ORDER BY datetime DESC NULLS FIRST, week DESC, event_seq DESC
           ) = 1 AS is_last
    FROM stored
    WHERE member_type IS NOT NULL
    QUALIFY bool_or(event_name = 'session_start') OVER (PARTITION BY load_week, user_pseudo_id)
), counted(load_week, user_pseudo_id, process) AS (
    SELECT DISTINCT load_week, user_pseudo_id, step FROM known
    UNION ALL
    SELECT load_week, user_pseudo_id, lower(session_status) FROM known WHERE is_last AND step = 'payment/approval'
)
SELECT load_week, process,
       (SELECT count(*) FROM counted WHERE load_week = weeks.load_week AND process = lines.process) AS counts,
       (SELECT count(*) FROM stored WHERE load_week = weeks.load_week) AS stored_rows,
       (SELECT count(*) FROM known WHERE load_week = weeks.load_week) AS clean_rows
FROM weeks, {{funnel_line_names}} AS lines
