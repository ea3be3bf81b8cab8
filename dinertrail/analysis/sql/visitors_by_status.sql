SELECT session_status, count(DISTINCT user_pseudo_id) AS visitors,
       row_number() OVER (ORDER BY visitors DESC, session_status)::INTEGER AS status_rank
FROM {{cleaned_events}}
WHERE session_status IS NOT NULL
GROUP BY session_status
