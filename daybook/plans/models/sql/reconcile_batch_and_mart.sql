WITH mart AS (
    SELECT order_id, order_date, sum(amount)::DECIMAL(38, 12) AS order_total
    FROM ${join_items_orders}
    GROUP BY ALL
)
SELECT
    order_id,
    CASE
        WHEN mart.order_date IS NULL THEN 'batch_only'
        WHEN batch.order_date IS NULL THEN 'mart_only'
        WHEN batch.order_date <> mart.order_date THEN 'date_differs'
        WHEN batch.order_total <> mart.order_total THEN 'total_differs'
    END AS difference_kind,
    batch.order_date AS batch_date,
    mart.order_date AS mart_date,
    ${double: batch.order_total} AS batch_total,
    ${double: mart.order_total} AS mart_total,
    ${double: coalesce(batch.order_total, 0) - coalesce(mart.order_total, 0)} AS gap
FROM ${order_revenue} batch
FULL JOIN mart USING (order_id)
WHERE difference_kind IS NOT NULL
