SELECT event_seq, source_file,
       max(order_id_filled) FILTER (run = 'whole') AS whole_order_id,
       max(order_id_filled) FILTER (run = 'file') AS file_order_id,
       max(in_audience) FILTER (run = 'whole') AS whole_kept,
       max(in_audience) FILTER (run = 'file') AS file_kept
FROM {{stitched_events}}
GROUP BY event_seq, source_file
HAVING whole_order_id IS DISTINCT FROM file_order_id OR whole_kept <> file_kept
