-- Every click path, raw or stored, with every rule that it matches.
WITH paths AS (
    SELECT css_path FROM {{raw_clicks}} UNION SELECT css_path FROM warehouse_events
), trials AS (
    SELECT *, CASE element_scope WHEN 'path' THEN css_path
                                 WHEN 'tail' THEN string_split(css_path, '>')[-1]
                                 WHEN 'id' THEN string_split(css_path, 'div#')[-1] END AS element
    FROM (SELECT css_path, unnest((SELECT list(r) FROM click_rules AS r), recursive := true) FROM paths)
)
SELECT css_path, rule_id, click_label, rule_id = min(rule_id) OVER (PARTITION BY css_path) AS wins
FROM trials
WHERE CASE page_test WHEN 'starts' THEN starts_with(css_path, page_text)
                     WHEN 'contains' THEN contains(css_path, page_text)
                     WHEN 'regex' THEN regexp_matches(css_path, page_text) END
  AND CASE element_test WHEN 'starts' THEN starts_with(element, element_text)
                        WHEN 'contains' THEN contains(element, element_text)
                        WHEN 'regex' THEN regexp_matches(element, element_text) END
