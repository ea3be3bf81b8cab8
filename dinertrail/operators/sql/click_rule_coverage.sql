SELECT rule_id, r.click_label, count(event_seq) AS matches, count(*) FILTER (m.wins) AS wins,
       CASE WHEN bool_or(m.wins) THEN 'live' WHEN count(event_seq) > 0 THEN 'shadowed' ELSE 'unused' END AS verdict
FROM click_rules AS r LEFT JOIN (FROM {{raw_clicks}} JOIN {{rule_matches}} USING (css_path)) AS m USING (rule_id)
GROUP BY rule_id, r.click_label
