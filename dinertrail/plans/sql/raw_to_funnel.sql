WITH known AS (
    SELECT *, CASE WHEN event_name = 'session_start' THEN event_name
                   WHEN uri LIKE '?%' OR uri LIKE 'payment%' THEN 'payment/approval'
                   ELSE uri END AS step,
           row_number() OVER (
               PARTITION BY user_pseudo_id ORDER BY datetime DESC NULLS FIRST, event_seq DESC, session_status DESC NULLS LAST
           ) = 1 AS is_last
    FROM {{enrich_events}}
    WHERE member_type IS NOT NULL
    QUALIFY bool_or(event_name = 'session_start') OVER (PARTITION BY user_pseudo_id)
), counted(user_pseudo_id, process) AS (
    SELECT DISTINCT user_pseudo_id, step FROM known
    UNION ALL SELECT user_pseudo_id, lower(session_status) FROM known WHERE is_last AND step = 'payment/approval'
)
SELECT process, count(user_pseudo_id) AS counts FROM {{funnel_line_names}} LEFT JOIN counted USING (process) GROUP BY process
