WITH texts AS MATERIALIZED (
    SELECT run_date, ${clean_text: COLUMNS(* EXCLUDE (run_date))} FROM raw_order_items
)
SELECT
    item_id,
    order_id,
    product_id,
    ${as_number: quantity} AS quantity,
    ${as_number: unit_price} AS unit_price,
    ${as_instant: ingested_at} AS ingested_at,
    note,
    run_date
FROM texts
