WITH RECURSIVE steps AS (
    SELECT step_no, process AS step FROM {{funnel_line_names}} WHERE step_no <= 4
), timed AS (
    SELECT user_pseudo_id, step_no, epoch_us(datetime) AS micros
    FROM {{cleaned_events}} JOIN steps USING (step)
    WHERE datetime IS NOT NULL
), reached(user_pseudo_id, step_no, micros, waited) AS (
    SELECT user_pseudo_id, step_no, min(micros), NULL::BIGINT FROM timed WHERE step_no = 1 GROUP BY 1, 2
    UNION ALL
    SELECT t.user_pseudo_id, t.step_no, min(t.micros), min(t.micros - r.micros)
    FROM reached AS r JOIN timed AS t ON t.user_pseudo_id = r.user_pseudo_id AND t.step_no = r.step_no + 1
    WHERE t.micros >= r.micros
    GROUP BY 1, 2
)
SELECT step_no, step, count(user_pseudo_id) AS visitors, median(waited) / 1e6 AS median_sec
FROM steps LEFT JOIN reached USING (step_no)
GROUP BY step_no, step
