SELECT
    batches.batch,
    items.*,
    ${amount} AS amount,
    coalesce(${value_reason}, if(orders.order_id IS NULL, 'orphan_item', NULL)) AS rejection_reason,
    orders.order_date,
    orders.customer_id,
    orders.status,
    orders.run_date AS order_run_date
FROM ${clean_items} items
JOIN batches USING (run_date)
LEFT JOIN (FROM ${batch_orders} WHERE rejection_reason IS NULL) orders
    ON orders.batch = batches.batch AND orders.order_id = items.order_id
