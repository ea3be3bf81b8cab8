WITH ranked AS (
    SELECT session_status = 'Failed' AS failed, count(*) OVER (PARTITION BY engagement_msec) AS tied,
           rank() OVER (ORDER BY engagement_msec) + (tied - 1) / 2 AS mid_rank
    FROM {{transition_clicks}}
    WHERE session_status IN ('Failed', 'Success')
)
SELECT count(*) FILTER (failed) AS n_failed, count(*) FILTER (NOT failed) AS n_success,
       CASE WHEN n_success > 0 THEN sum(mid_rank) FILTER (failed) - n_failed * (n_failed + 1) / 2 END AS u_stat,
       u_stat / (n_failed * n_success) AS superiority,
       (u_stat - n_failed * n_success / 2) / nullif(sqrt(n_failed * n_success / count(*) * var_samp(mid_rank)), 0) AS z_stat
FROM ranked
