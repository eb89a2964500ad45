SELECT
    order_id,
    customer_id,
    order_date,
    status,
    ingested_at,
    line_id,
    min(run_date) OVER versions AS first_run_date,
    max(run_date) OVER versions AS last_run_date,
    count(*) OVER versions AS version_count
FROM ${clean_orders}
WHERE order_id IS NOT NULL
WINDOW versions AS (PARTITION BY order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC NULLS LAST, line_id) = 1
