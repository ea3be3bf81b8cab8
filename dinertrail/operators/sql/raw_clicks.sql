SELECT event_seq, datetime, user_pseudo_id, uri || '||' || concat(click_5, click_4, click_3, click_2, click_1) AS css_path
FROM {{classified_events}}
WHERE event_name = 'Click'
