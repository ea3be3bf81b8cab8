-- One row per cleaned event and column, with the value as text.
SELECT *, CASE WHEN kind = 'number' THEN column_value::BIGINT END AS number
FROM (
    FROM (SELECT COLUMNS(* EXCLUDE (step, label, event_no, outcome))::VARCHAR FROM {{cleaned_events}})
    UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
JOIN {{column_kinds}} USING (column_name)
