SELECT DISTINCT order_id, product_id FROM ${earning_items} WHERE product_id IS NOT NULL
