SELECT DISTINCT order_id FROM ${all_orders} WHERE rejection_reason IS NULL
