SELECT event_seq, user_pseudo_id,
       coalesce(e.user_id, max(e.user_id) OVER visitor) AS user_id,
       e.user_id IS NULL AND max(e.user_id) OVER visitor IS NOT NULL AS was_filled,
       nullif(bool_or(contains(page_location, 'callback')) OVER visitor, false) AS visit_login_page
FROM {{flatten_params}} AS e
WINDOW visitor AS (PARTITION BY user_pseudo_id, CASE WHEN user_pseudo_id IS NULL THEN event_seq END)
