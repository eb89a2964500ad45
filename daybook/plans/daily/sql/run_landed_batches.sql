WITH raw_orders AS MATERIALIZED ${ready_orders},
raw_order_items AS MATERIALIZED ${ready_items},
batches AS (SELECT run_date AS batch, run_date FROM ${dated_batch_scan} WHERE state = 'ready')
SELECT
    batch AS run_date,
    input_orders,
    input_items,
    duplicate_orders,
    rejected_orders,
    rejected_items,
    daily_revenue_rows,
    total_revenue,
    total_orders_count
FROM ${batch_figures}
