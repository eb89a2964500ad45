SELECT * EXCLUDE (batch, rejection_reason) FROM ${all_orders} ORDER BY order_id NULLS LAST
