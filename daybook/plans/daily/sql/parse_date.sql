SELECT
    'order_date' AS column_name,
    raw.order_date AS raw_value,
    count(*) AS cell_count,
    clean.order_date AS value
FROM raw_orders raw
JOIN ${clean_orders} clean USING (line_id)
GROUP BY ALL
