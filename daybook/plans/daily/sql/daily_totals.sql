SELECT order_date, sum(amount) AS total_revenue, count(DISTINCT order_id) AS orders_count
FROM ${earning_items}
GROUP BY ALL
