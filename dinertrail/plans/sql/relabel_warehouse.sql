SELECT row_id, css_path_labeled AS old_label, coalesce(click_label, css_path) AS new_label
FROM warehouse_events LEFT JOIN (FROM {{rule_matches}} WHERE wins) USING (css_path)
WHERE event_name = 'Click' AND old_label IS DISTINCT FROM new_label
