WITH rejects (source_table, failed_rules, recorded_reason) AS (
    SELECT
        'orders',
        concat_ws(
            '+',
            if(order_id IS NULL, 'null_order_id', NULL),
            if(customer_id IS NULL, 'null_customer_id', NULL),
            if(order_date IS NULL, 'null_order_date', NULL),
            if(status IS NULL, 'null_status', NULL)
        ),
        rejection_reason
    FROM ${all_orders}
    UNION ALL
    SELECT
        'order_items',
        concat_ws(
            '+',
            if(quantity IS NULL, 'null_quantity', NULL),
            if(unit_price > 0, NULL, 'invalid_unit_price'),
            if(order_date IS NULL, 'orphan_item', NULL)
        ),
        rejection_reason
    FROM ${all_items}
)
SELECT *, count(*) AS row_count FROM rejects WHERE recorded_reason IS NOT NULL GROUP BY ALL
