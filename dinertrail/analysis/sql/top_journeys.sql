WITH changes AS (
    SELECT * FROM {{cleaned_events}}
    WHERE order_id IS NOT NULL AND step IN ('session_start', 'menus', 'auth', 'tab', 'payment/approval')
    QUALIFY step IS DISTINCT FROM lag(step) OVER (PARTITION BY order_id ORDER BY datetime NULLS LAST, row_id)
), journeys AS (
    SELECT outcome, string_agg(step, '>' ORDER BY datetime NULLS LAST, row_id) AS journey FROM changes GROUP BY order_id, outcome
)
SELECT journey, row_number() OVER (ORDER BY count(*) DESC, journey)::INTEGER AS journey_rank, count(*) AS orders,
       count(*) FILTER (outcome = 'Success') AS succeeded, count(*) FILTER (outcome = 'Failed') AS failed
FROM journeys
GROUP BY journey
QUALIFY journey_rank <= 50
