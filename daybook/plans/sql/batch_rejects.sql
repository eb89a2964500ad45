SELECT run_date, 'orders' AS source_table, order_id, NULL AS item_id, rejection_reason
FROM ${batch_orders}
WHERE rejection_reason IS NOT NULL
UNION ALL
SELECT run_date, 'order_items', order_id, item_id, rejection_reason
FROM ${batch_items}
WHERE rejection_reason IS NOT NULL
