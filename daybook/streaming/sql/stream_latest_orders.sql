SELECT order_id, line_id, customer_id, order_date, status, ingested_at, rejection_reason
FROM ${all_orders}
WHERE order_id IS NOT NULL
