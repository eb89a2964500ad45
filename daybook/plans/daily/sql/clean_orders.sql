WITH texts AS MATERIALIZED (
    SELECT line_id, run_date, ${clean_text: COLUMNS(* EXCLUDE (line_id, run_date))} FROM raw_orders
)
SELECT
    line_id,
    order_id,
    customer_id,
    ${as_date: order_date} AS order_date,
    lower(status) AS status,
    ${as_instant: ingested_at} AS ingested_at,
    note,
    run_date
FROM texts
