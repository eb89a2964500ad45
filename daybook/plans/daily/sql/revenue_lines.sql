SELECT order_date, order_id, customer_id, item_id, product_id, quantity, unit_price, amount
FROM ${earning_items}
