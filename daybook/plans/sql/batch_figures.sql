WITH everything AS (
    SELECT batch, 'order' AS kind, rejection_reason, duplicates_removed FROM ${batch_orders}
    UNION ALL BY NAME SELECT batch, 'item' AS kind, rejection_reason FROM ${batch_items}
    UNION ALL BY NAME SELECT batch, 'day' AS kind, total_revenue, orders_count FROM ${batch_revenue}
    UNION ALL BY NAME SELECT batch FROM batches
)
SELECT
    batch,
    coalesce(sum(duplicates_removed + 1), 0)::BIGINT AS input_orders,
    count(*) FILTER (kind = 'item') AS input_items,
    coalesce(sum(duplicates_removed), 0)::BIGINT AS duplicate_orders,
    0::BIGINT AS duplicate_items,
    count(rejection_reason) FILTER (kind = 'order') AS rejected_orders,
    count(rejection_reason) FILTER (kind = 'item') AS rejected_items,
    count(*) FILTER (kind = 'order' AND rejection_reason IS NULL) AS valid_orders,
    count(*) FILTER (kind = 'item' AND rejection_reason IS NULL) AS valid_items,
    count(*) FILTER (rejection_reason = 'null_order_id') AS null_order_id,
    count(*) FILTER (rejection_reason = 'null_customer_id') AS null_customer_id,
    count(*) FILTER (rejection_reason = 'null_order_date') AS null_order_date,
    count(*) FILTER (rejection_reason = 'null_status') AS null_status,
    count(*) FILTER (rejection_reason = 'null_quantity') AS null_quantity,
    count(*) FILTER (rejection_reason = 'invalid_unit_price') AS invalid_unit_price,
    count(*) FILTER (rejection_reason = 'orphan_item') AS orphan_items,
    count(*) FILTER (kind = 'day') AS daily_revenue_rows,
    ${double: coalesce(sum(total_revenue), 0)} AS total_revenue,
    coalesce(sum(orders_count), 0)::BIGINT AS total_orders_count
FROM everything
GROUP BY batch
