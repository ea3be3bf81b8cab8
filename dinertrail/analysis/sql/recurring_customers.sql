SELECT *, count(*) FILTER (is_recurring) OVER () AS recurring_total
FROM (
    SELECT customer_id, count(DISTINCT user_pseudo_id) AS visitors, visitors > 1 AS is_recurring
    FROM {{cleaned_events}}
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
