WITH orders AS (
    SELECT label AS last_label, outcome FROM {{cleaned_events}}
    WHERE outcome IN ('Success', 'Failed')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY label IS NULL, datetime DESC NULLS FIRST, row_id DESC) = 1
)
SELECT last_label, count(*) AS orders, count(*) FILTER (outcome = 'Success') AS succeeded,
       count(*) FILTER (outcome = 'Failed') AS failed,
       failed / nullif((SELECT count(*) FROM orders WHERE outcome = 'Failed'), 0) AS share_of_failures
FROM orders
GROUP BY last_label
