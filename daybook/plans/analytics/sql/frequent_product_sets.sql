WITH RECURSIVE members AS MATERIALIZED (
    SELECT *, count(DISTINCT order_id) OVER () AS baskets FROM ${basket_members}
),
occurrences AS (
    SELECT order_id, [product_id] AS products, baskets FROM members
    UNION ALL
    SELECT order_id, list_append(products, product_id), members.baskets
    FROM occurrences
    JOIN members USING (order_id)
    WHERE len(products) < 4 AND product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= greatest(4, members.baskets / 1000)
)
SELECT
    products,
    len(products)::INTEGER AS set_size,
    count(*) AS order_count,
    count(*) / max(baskets) AS support
FROM occurrences
WHERE len(products) > 1
GROUP BY products
