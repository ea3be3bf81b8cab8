-- The profiled columns of the warehouse table.
SELECT column_name, CASE column_type WHEN 'BIGINT' THEN 'number' WHEN 'VARCHAR' THEN 'text' ELSE 'time' END AS kind
FROM (DESCRIBE warehouse_events)
WHERE column_name != 'row_id'
