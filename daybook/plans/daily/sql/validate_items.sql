SELECT item_id, order_id, product_id, quantity, unit_price, ingested_at, note, rejection_reason
FROM ${all_items}
