-- Flat events with their export, their page and whether they are on the ordering site.
SELECT * EXCLUDE (rest),
       coalesce(regexp_matches(page_location, 'sg.example|order.example'), false) AS on_site,
       CASE WHEN contains(rest, 'callback') THEN 'callback_from_sns'
            WHEN contains(rest, 'auth') THEN 'auth'
            WHEN contains(rest, 'token') THEN 'token'
            WHEN contains(rest, 'customer-receipt?resultCode=0000&status=approvement') THEN 'customer-receipt'
            WHEN contains(rest, 'payments/receipt?') THEN 'payments/receipt'
            ELSE rest END AS uri
FROM (SELECT *, string_split(page_location, 'example.com/')[-1] AS rest FROM {{flatten_params}})
JOIN (SELECT event_seq, source_file FROM raw_events) USING (event_seq)
