WITH members AS (
    SELECT label, engagement_time_msec, unnest(['all', CASE WHEN session_status = 'Failed' THEN 'failed' END]) AS cohort
    FROM {{cleaned_events}}
)
SELECT cohort, label,
       row_number() OVER (PARTITION BY cohort ORDER BY avg(engagement_time_msec) DESC NULLS LAST, label) - 1 AS label_rank,
       avg(engagement_time_msec) AS mean_msec, mean_msec / 1000 AS mean_sec,
       count(*) OVER (PARTITION BY cohort) AS label_count, label = 'diner-menu-horizontal_scroll_menus' AS is_scrolling
FROM members
WHERE cohort IS NOT NULL AND label IS NOT NULL
GROUP BY cohort, label
QUALIFY label_rank < 20 OR is_scrolling
