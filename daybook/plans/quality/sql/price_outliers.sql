WITH priced AS (
    SELECT
        *,
        median(unit_price::DECIMAL(24, 7)) OVER (PARTITION BY product_id) AS usual,
        count(*) OVER (PARTITION BY product_id) AS prices
    FROM ${clean_items}
    WHERE product_id IS NOT NULL AND unit_price > 0
)
SELECT
    run_date,
    item_id,
    order_id,
    product_id,
    unit_price,
    ${double: usual} AS median_price,
    ${double: unit_price} / median_price AS price_ratio
FROM priced
WHERE prices >= 5 AND (unit_price > usual * 5 OR unit_price::DECIMAL(24, 7) * 5 < usual)
