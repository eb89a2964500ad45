WITH products AS (
    SELECT
        product_id,
        sum(amount) AS amount,
        count(DISTINCT customer_id) AS customer_count,
        nullif(greatest(${double: sum(sum(amount)) OVER ()}, 0), 0) AS total
    FROM ${earning_items}
    GROUP BY product_id
)
SELECT
    row_number() OVER ranking AS product_rank,
    product_id,
    ${double: amount} AS revenue,
    customer_count,
    revenue / total AS revenue_share,
    ${double: sum(amount) OVER ranking} / total AS cumulative_share
FROM products
WINDOW ranking AS (ORDER BY amount DESC, product_id NULLS LAST)
