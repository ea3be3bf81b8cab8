SELECT css_path, count(*) AS click_count, count(DISTINCT user_pseudo_id) AS visitors, min(datetime) AS first_seen,
       count(*) / (SELECT count(*) FROM raw_events WHERE event_name = 'Click') AS share
FROM {{raw_clicks}} ANTI JOIN {{rule_matches}} USING (css_path)
WHERE css_path IS NOT NULL
GROUP BY css_path
