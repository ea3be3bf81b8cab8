-- The events of known diners, with payment pages and sign-in labels merged.
SELECT * REPLACE (
    make_timestamp(epoch_us(datetime)) AS datetime,
    CASE WHEN uri LIKE '?%' OR uri LIKE 'payment%' THEN 'payment/approval' ELSE uri END AS uri,
    CASE WHEN contains(css_path_labeled, 'callback') THEN 'callback'
         WHEN contains(css_path_labeled, 'token') THEN 'token'
         ELSE css_path_labeled END AS css_path_labeled
)
FROM warehouse_events
WHERE member_type IS NOT NULL
