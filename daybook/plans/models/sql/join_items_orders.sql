SELECT order_date, order_id, item_id, quantity::DECIMAL(19, 2) * unit_price AS amount
FROM ${filter_valid_items}
JOIN ${filter_valid_orders} USING (order_id)
WHERE status = 'completed'
