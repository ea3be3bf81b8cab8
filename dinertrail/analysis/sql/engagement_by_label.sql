SELECT label, count(*) AS click_count, count(engagement_time_msec) AS timed_clicks,
       avg(engagement_time_msec) AS mean_msec,
       avg(engagement_time_msec) FILTER (session_status = 'Failed') AS failed_msec
FROM {{cleaned_events}}
WHERE label IS NOT NULL
GROUP BY label
