WITH clicks AS (
    SELECT order_id, outcome, label, row_number() OVER (PARTITION BY order_id ORDER BY datetime NULLS LAST, row_id) AS place
    FROM {{cleaned_events}}
    WHERE label IS NOT NULL AND outcome IN ('Failed', 'Success')
), pairs AS (
    SELECT DISTINCT a.order_id, a.outcome, a.label AS label_1, b.label AS label_2, b.place
    FROM clicks AS a JOIN clicks AS b ON a.order_id = b.order_id AND a.place < b.place
), patterns AS (
    SELECT *, NULL AS label_3 FROM pairs
    UNION ALL
    SELECT p.*, c.label FROM pairs AS p JOIN clicks AS c ON p.order_id = c.order_id AND p.place < c.place
)
SELECT label_1, label_2, label_3, count(DISTINCT order_id) FILTER (outcome = 'Failed') AS failed_orders,
       count(DISTINCT order_id) FILTER (outcome = 'Success') AS success_orders
FROM patterns
GROUP BY label_1, label_2, label_3
HAVING failed_orders > 0
   AND failed_orders * 20 >= (SELECT count(DISTINCT order_id) FROM {{cleaned_events}} WHERE outcome = 'Failed')
