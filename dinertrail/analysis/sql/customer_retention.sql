WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('week', datetime)::DATE AS monday,
           min(monday) OVER (PARTITION BY customer_id) AS cohort_week
    FROM {{cleaned_events}}
    WHERE customer_id IS NOT NULL AND datetime IS NOT NULL
), counted AS (
    SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_later, count(*) AS customers FROM active GROUP BY ALL
)
SELECT *, first_value(customers) OVER (PARTITION BY cohort_week ORDER BY weeks_later) AS cohort_size,
       customers / cohort_size AS retention
FROM counted
