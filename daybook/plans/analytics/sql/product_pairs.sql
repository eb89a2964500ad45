WITH members AS MATERIALIZED (
    SELECT
        *,
        count(*) OVER (PARTITION BY product_id) AS orders,
        count(DISTINCT order_id) OVER () AS baskets
    FROM ${basket_members}
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS pair_orders,
    a.orders AS orders_a,
    b.orders AS orders_b,
    count(*) * max(a.baskets) / (a.orders * b.orders) AS lift
FROM members a
JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING pair_orders >= 3
