WITH raw_orders AS MATERIALIZED ${ready_orders},
raw_order_items AS MATERIALIZED ${ready_items}
FROM ${backfill_batches}
