WITH pairs AS (
    SELECT user_pseudo_id, step AS from_step, lead(step) OVER (PARTITION BY user_pseudo_id ORDER BY event_no) AS to_step
    FROM {{cleaned_events}}
    WHERE step IS NOT NULL
)
SELECT from_step, to_step, count(*) AS moves, count(DISTINCT user_pseudo_id) AS visitors,
       moves / sum(moves) OVER (PARTITION BY from_step) AS share
FROM pairs
WHERE from_step IS DISTINCT FROM to_step
GROUP BY from_step, to_step
