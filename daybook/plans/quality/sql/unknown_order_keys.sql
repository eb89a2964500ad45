SELECT order_id, count(*) AS item_count, min(run_date) AS first_run_date
FROM ${clean_items}
ANTI JOIN ${clean_orders} USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY order_id
