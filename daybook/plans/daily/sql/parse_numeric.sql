SELECT
    column_name,
    raw_value,
    count(*) AS cell_count,
    ${as_number: ${clean_text: raw_value}} AS value
FROM raw_order_items UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (quantity, unit_price))
GROUP BY column_name, raw_value
