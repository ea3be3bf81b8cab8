WITH stages AS (
    SELECT source_file, 'raw' AS stage FROM raw_events
    UNION ALL BY NAME SELECT source_file, 'prepared' AS stage, in_audience FROM {{stitched_events}} WHERE run = 'file'
    UNION ALL BY NAME SELECT *, 'enriched' AS stage FROM {{enriched_events}} WHERE run = 'file'
)
SELECT source_file, count(*) FILTER (stage = 'raw') AS raw_rows, count(*) FILTER (stage = 'prepared') AS prepared_rows,
       count(*) FILTER (in_audience) AS audience_rows, count(*) FILTER (stage = 'enriched') AS enriched_rows,
       count(order_id) AS matched_rows, count(DISTINCT css_path_labeled) AS labels, max(datetime) AS last_datetime
FROM stages
GROUP BY source_file
