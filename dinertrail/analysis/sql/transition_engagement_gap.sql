WITH buttons AS (
    SELECT label, nullif(regexp_extract(label, '(?s)(from|to).*'), '') AS short_label, count(*) AS click_count,
           avg(engagement_time_msec) AS mean_msec,
           avg(engagement_time_msec) FILTER (session_status = 'Failed') AS failed_msec,
           avg(engagement_time_msec) FILTER (session_status = 'Success') AS success_msec,
           failed_msec > success_msec AS failed_slower, abs(failed_msec - success_msec) AS gap_msec
    FROM {{transition_clicks}}
    GROUP BY label
)
SELECT *, gap_msec IS NOT NULL AND row_number() OVER (ORDER BY gap_msec DESC NULLS LAST, label) = 1 AS is_largest_gap
FROM buttons
