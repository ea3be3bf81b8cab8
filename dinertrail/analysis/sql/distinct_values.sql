SELECT DISTINCT column_name, column_value
FROM {{cleaned_cells}}
WHERE column_name IN ('user_pseudo_id', 'uri', 'css_path_labeled', 'session_status')
