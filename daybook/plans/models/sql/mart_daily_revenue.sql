SELECT order_date, sum(amount) AS total_revenue, count(DISTINCT order_id) AS orders_count
FROM ${join_items_orders}
GROUP BY ALL
ORDER BY ALL
