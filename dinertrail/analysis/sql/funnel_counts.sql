WITH contributions(process, n) AS (
    SELECT step, count(DISTINCT user_pseudo_id) FROM {{cleaned_events}} GROUP BY step
    UNION ALL SELECT lower(session_status), 1 FROM {{last_event_per_visitor}} WHERE step = 'payment/approval'
    UNION ALL SELECT uri, 0 FROM {{cleaned_events}}
    UNION ALL SELECT unnest(['session_start', 'success', 'failed']), 0
)
SELECT process, sum(n)::BIGINT AS counts FROM contributions WHERE process IS NOT NULL GROUP BY process
