SELECT
    batch,
    order_date,
    sum(amount) AS exact_revenue,
    ${cents: sum(amount)} AS total_revenue,
    count(DISTINCT order_id) AS orders_count
FROM ${batch_items}
WHERE rejection_reason IS NULL AND status = 'completed'
GROUP BY batch, order_date
