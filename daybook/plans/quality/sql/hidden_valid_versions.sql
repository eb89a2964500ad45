WITH fallbacks AS (
    FROM ${clean_orders}
    WHERE ${order_reason} IS NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY ingested_at DESC NULLS LAST, line_id
    )
),
orphans AS (SELECT order_id, amount FROM ${all_items} WHERE rejection_reason = 'orphan_item')
SELECT
    order_id,
    newest.line_id AS rejected_line_id,
    rejection_reason,
    fallbacks.line_id AS fallback_line_id,
    fallbacks.order_date AS fallback_date,
    fallbacks.status AS fallback_status,
    count(amount) AS orphaned_items,
    ${double: coalesce(sum(amount) FILTER (fallbacks.status = 'completed'), 0)} AS lost_revenue
FROM ${all_orders} newest
JOIN fallbacks USING (order_id)
LEFT JOIN orphans USING (order_id)
WHERE rejection_reason IS NOT NULL
GROUP BY ALL
