WITH dated AS (
    SELECT
        *,
        ${as_date: regexp_extract(file_name, '\A(?:orders|order_items)_(..........)\.csv\z', 1)}
            AS run_date,
        ${csv_fields: if(header_text[1] = chr(65279), header_text[2:], header_text)} AS written
    FROM landed_files
)
SELECT
    file_id,
    file_name,
    if(run_date IS NULL, NULL, file_name[:-16]) AS kind,
    run_date,
    coalesce([lower(${trimmed: name}) FOR name IN written], []) AS header,
    CASE kind
        WHEN 'orders' THEN ['customer_id', 'ingested_at', 'order_date', 'order_id', 'status']
        WHEN 'order_items' THEN ['ingested_at', 'order_id', 'quantity', 'unit_price']
    END AS required
FROM dated
