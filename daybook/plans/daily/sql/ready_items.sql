SELECT item_id, order_id, product_id, quantity, unit_price, ingested_at, note, run_date
FROM ${ready_records}
WHERE kind = 'order_items'
