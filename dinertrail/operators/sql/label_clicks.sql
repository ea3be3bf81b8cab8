SELECT event_seq, css_path, rule_id, coalesce(click_label, css_path) AS css_path_labeled
FROM {{raw_clicks}} LEFT JOIN (FROM {{rule_matches}} WHERE wins) USING (css_path)
