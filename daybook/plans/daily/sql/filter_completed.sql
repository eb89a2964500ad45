SELECT order_id, customer_id, order_date, ingested_at
FROM ${all_orders}
WHERE rejection_reason IS NULL AND status = 'completed'
