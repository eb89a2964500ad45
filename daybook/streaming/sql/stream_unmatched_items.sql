WITH versions AS MATERIALIZED ${clean_orders}
SELECT run_date, item_id, order_id, ingested_at, ${double: ${amount}} AS amount
FROM ${clean_items} items
WHERE ${value_reason} IS NULL AND ingested_at IS NOT NULL AND NOT EXISTS (
    FROM versions
    WHERE order_id = items.order_id
        AND ingested_at BETWEEN items.ingested_at - INTERVAL 24 HOUR
            AND items.ingested_at + INTERVAL 24 HOUR
)
