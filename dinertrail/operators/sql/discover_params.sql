WITH filled AS (
    SELECT source_file, param_key, slot
    FROM (UNPIVOT (SELECT event_seq, param_key, COLUMNS('_value$')::VARCHAR FROM {{params_to_map}})
          ON COLUMNS('_value$') INTO NAME slot VALUE cell)
    JOIN raw_events USING (event_seq)
), grid AS (
    SELECT source_file, count(*) AS export_rows,
           unnest((SELECT list(DISTINCT {'param_key': param_key, 'slot': slot}) FROM filled), recursive := true)
    FROM raw_events
    GROUP BY source_file
)
SELECT source_file, param_key, slot, count(filled.slot) AS events, count(filled.slot) / export_rows AS share
FROM grid LEFT JOIN filled USING (source_file, param_key, slot)
GROUP BY source_file, param_key, slot, export_rows
