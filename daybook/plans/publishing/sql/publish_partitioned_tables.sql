WITH items AS (
    SELECT order_id, count(*) AS items, sum(amount) AS amount
    FROM ${all_items}
    WHERE rejection_reason IS NULL
    GROUP BY order_id
)
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS order_count,
    coalesce(sum(items), 0)::BIGINT AS item_count,
    count(*) FILTER (items IS NULL) AS orders_without_items,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    ${double: coalesce(sum(amount), 0)} AS item_amount
FROM ${all_orders}
LEFT JOIN items USING (order_id)
WHERE rejection_reason IS NULL
GROUP BY ALL
