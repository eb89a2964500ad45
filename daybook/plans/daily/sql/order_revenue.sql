SELECT order_id, order_date, customer_id, count(*) AS line_count, sum(amount) AS order_total
FROM ${earning_items}
GROUP BY ALL
