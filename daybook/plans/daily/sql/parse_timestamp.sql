SELECT
    'ingested_at' AS column_name,
    raw.ingested_at AS raw_value,
    count(*) AS cell_count,
    clean.ingested_at AS value
FROM raw_orders raw
JOIN ${clean_orders} clean USING (line_id)
GROUP BY ALL
