WITH lags AS (
    SELECT 'orders' AS source_table, min(versions.run_date) - orders.order_date AS lag_days
    FROM ${all_orders} orders
    JOIN ${clean_orders} versions USING (order_id)
    WHERE rejection_reason IS NULL
    GROUP BY order_id, orders.order_date
    UNION ALL
    SELECT 'order_items', run_date - order_date FROM ${all_items} WHERE rejection_reason IS NULL
)
SELECT source_table, lag_days::INTEGER AS lag_days, count(*) AS row_count, cumulative_share
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY source_table ORDER BY lag_days) AS cumulative_share
    FROM lags
)
GROUP BY ALL
