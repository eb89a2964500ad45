WITH orders AS (
    SELECT
        *,
        date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM ${order_revenue}
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    ${double: sum(order_total)} AS revenue
FROM (
    SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM orders
)
GROUP BY cohort_month, months_since, cohort_size
