WITH cells AS (
    SELECT 'orders' AS source_table, run_date, column_name, cell
    FROM raw_orders UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (order_id, customer_id, order_date, status, ingested_at, note)
    )
    UNION ALL
    SELECT 'order_items', run_date, column_name, cell
    FROM raw_order_items UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (
            item_id, order_id, product_id, quantity, unit_price, ingested_at, note
        )
    )
),
texts AS MATERIALIZED (SELECT *, ${clean_text: cell} AS text FROM cells),
parsed AS (
    SELECT
        *,
        CASE
            WHEN column_name = 'status' THEN lower(text)
            WHEN column_name = 'order_date' THEN ${as_date: text}::VARCHAR
            WHEN column_name = 'ingested_at' THEN ${as_instant: text}::VARCHAR
            WHEN column_name IN ('quantity', 'unit_price') THEN ${as_number: text}::VARCHAR
            ELSE text
        END AS value
    FROM texts
)
SELECT
    source_table,
    run_date,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (text IS NULL) AS missing_count,
    count(*) FILTER (text <> cell) AS padded_count,
    count(text) FILTER (value IS NULL) AS unparsed_count,
    count(DISTINCT value) AS distinct_count,
    max(length(cell))::INTEGER AS max_length
FROM parsed
GROUP BY ALL
