SELECT
    order_id,
    item_id,
    order_date,
    count(*) AS copy_count,
    count(DISTINCT run_date) AS batch_count,
    count(DISTINCT (product_id, quantity, unit_price)) AS variant_count,
    ${double: sum(amount)} AS counted_amount,
    ${double: min(amount)} AS min_amount,
    ${double: max(amount)} AS max_amount
FROM ${earning_items}
WHERE item_id IS NOT NULL
GROUP BY ALL
HAVING copy_count > 1
