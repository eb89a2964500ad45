WITH cells AS (
    SELECT 'orders' AS source_table, run_date, column_name, raw_value
    FROM raw_orders UNPIVOT (raw_value FOR column_name IN (order_date, ingested_at))
    UNION ALL
    SELECT 'order_items', run_date, column_name, raw_value
    FROM raw_order_items UNPIVOT (raw_value FOR column_name IN (quantity, unit_price, ingested_at))
)
SELECT
    source_table,
    column_name,
    raw_value,
    count(*) AS cell_count,
    min(run_date) AS first_run_date,
    max(run_date) AS last_run_date
FROM cells
WHERE if(
    column_name IN ('quantity', 'unit_price'),
    ${as_two_places: ${spaces_trimmed: raw_value}} IS NULL,
    ${as_instant: ${spaces_trimmed: raw_value}} IS NULL
)
GROUP BY ALL
