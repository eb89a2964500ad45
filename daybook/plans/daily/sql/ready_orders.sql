SELECT record_id AS line_id, order_id, customer_id, order_date, status, ingested_at, note, run_date
FROM ${ready_records}
WHERE kind = 'orders'
