FROM ${clean_orders} ORDER BY order_id NULLS LAST, ingested_at DESC NULLS LAST, line_id
