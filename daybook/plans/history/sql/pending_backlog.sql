WITH batches AS ${growing_batches},
pending AS (
    SELECT batch, order_date
    FROM ${batch_orders}
    WHERE rejection_reason IS NULL AND status = 'pending'
    UNION ALL BY NAME
    SELECT batch, amount FROM ${batch_items} WHERE rejection_reason IS NULL AND status = 'pending'
    UNION ALL BY NAME
    SELECT batch FROM batches
)
SELECT
    batch AS run_date,
    count(order_date) AS pending_orders,
    count(*) FILTER (batch - order_date > 7) AS overdue_orders,
    ${double: coalesce(sum(amount), 0)} AS pending_amount
FROM pending
GROUP BY batch
