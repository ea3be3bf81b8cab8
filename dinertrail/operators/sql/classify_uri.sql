SELECT event_seq, on_site, uri,
       CASE WHEN uri LIKE '?%' OR uri LIKE 'payment%' THEN 'payment/approval' ELSE uri END AS funnel_uri
FROM {{classified_events}}
