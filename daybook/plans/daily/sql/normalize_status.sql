SELECT
    'status' AS column_name,
    raw.status AS raw_value,
    count(*) AS cell_count,
    clean.status AS value
FROM raw_orders raw
JOIN ${clean_orders} clean USING (line_id)
GROUP BY ALL
