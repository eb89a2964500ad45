FROM (
    SELECT 'orders' AS source_table, * EXCLUDE (line_id) FROM ${validate_orders}
    UNION ALL BY NAME
    SELECT 'order_items' AS source_table, * FROM ${validate_items}
)
WHERE rejection_reason IS NOT NULL
