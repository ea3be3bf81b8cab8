-- The last entry of every key in every event.
SELECT event_seq, entry.key AS param_key, entry.value.string_value AS string_value, entry.value.int_value AS int_value,
       entry.value.float_value AS float_value, entry.value.double_value AS double_value
FROM (SELECT event_seq, unnest(event_params) AS entry, generate_subscripts(event_params, 1) AS place FROM raw_events)
WHERE entry.key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_seq, entry.key ORDER BY place DESC) = 1
