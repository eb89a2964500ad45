WITH orders AS MATERIALIZED ${all_orders},
orphans AS (
    SELECT order_id, count(*) AS item_count, ${double: sum(amount)} AS amount
    FROM ${all_items}
    WHERE rejection_reason = 'orphan_item'
    GROUP BY order_id
),
explained AS (
    SELECT
        *,
        (SELECT rejection_reason FROM orders WHERE order_id = orphans.order_id) AS order_reason,
        (
            SELECT min(order_id)
            FROM orders
            WHERE rejection_reason IS NULL
                AND ltrim(lower(order_id), '0') = ltrim(lower(orphans.order_id), '0')
        ) AS look_alike
    FROM orphans
)
SELECT
    order_id,
    CASE
        WHEN order_id IS NULL THEN 'null_key'
        WHEN order_reason IS NOT NULL THEN 'rejected_order'
        WHEN look_alike IS NOT NULL THEN 'near_match'
        ELSE 'unknown_order'
    END AS cause,
    order_reason,
    if(cause = 'near_match', look_alike, NULL) AS suggested_order_id,
    item_count,
    amount
FROM explained
