SELECT
    ${check_null_violations} AS orders_null_violations,
    (
        SELECT count(*) FROM (SELECT 1 FROM ${stg_orders} GROUP BY order_id HAVING count(*) > 1)
    ) AS duplicate_order_keys,
    ${check_invalid_items} AS invalid_items,
    ${check_orphan_items} AS orphan_items
