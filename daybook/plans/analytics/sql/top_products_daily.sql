SELECT
    order_date,
    (row_number() OVER (PARTITION BY order_date ORDER BY sum(amount) DESC, product_id))::INTEGER
        AS product_rank,
    product_id,
    ${double: sum(amount)} AS revenue,
    ${double: sum(quantity)} AS units,
    count(DISTINCT order_id) AS order_count
FROM ${earning_items}
WHERE product_id IS NOT NULL
GROUP BY order_date, product_id
QUALIFY product_rank <= 5
