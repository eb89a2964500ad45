SELECT run_date FROM raw_orders UNION SELECT run_date FROM raw_order_items
