WITH orders AS (
    SELECT
        *,
        max(order_date) OVER () AS latest,
        order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM ${order_revenue}
)
SELECT
    customer_id,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    min(latest - order_date)::INTEGER AS recency_days,
    count(*) AS order_count,
    ${double: sum(order_total)} AS revenue,
    nullif(max(gap), 0)::INTEGER AS longest_gap_days
FROM orders
GROUP BY customer_id
