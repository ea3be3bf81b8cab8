-- Stages one and two, done twice: over all exports together (run 'whole') and for each by itself (run 'file').
WITH runs AS (
    SELECT *, unnest(['whole', 'file']) AS run, unnest(['', source_file]) AS scope FROM {{classified_events}}
), identified AS (
    SELECT * REPLACE (coalesce(user_id, max(user_id) OVER visitor) AS user_id),
           nullif(bool_or(contains(page_location, 'callback')) OVER visitor, false) AS visit_login_page
    FROM runs
    WINDOW visitor AS (PARTITION BY run, scope, user_pseudo_id, CASE WHEN user_pseudo_id IS NULL THEN event_seq END)
), filled AS (
    SELECT *, coalesce(
        last_value(current_order_id IGNORE NULLS) OVER (visit ROWS UNBOUNDED PRECEDING),
        first_value(current_order_id IGNORE NULLS) OVER (visit ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    ) AS order_id_filled
    FROM identified
    WHERE on_site
    WINDOW visit AS (
        PARTITION BY run, scope, user_pseudo_id, ga_session_id,
                     CASE WHEN user_pseudo_id IS NULL OR ga_session_id IS NULL THEN event_seq END
        ORDER BY datetime NULLS LAST, event_seq
    )
)
SELECT * EXCLUDE (on_site), coalesce(
    user_pseudo_id IS NOT NULL AND device_category = 'mobile' AND bool_or(
        event_name = 'Click' AND uri NOT LIKE 'stores%' AND (order_id_filled IS NOT NULL OR user_id IS NOT NULL)
    ) OVER (PARTITION BY run, scope, user_pseudo_id), false) AS in_audience
FROM filled
