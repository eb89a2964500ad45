WITH instants AS (
    SELECT *, (customer_id, order_date, status) AS state
    FROM ${clean_orders}
    WHERE order_id IS NOT NULL AND ingested_at IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY order_id, ingested_at)
),
starts AS (
    FROM instants
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY ingested_at)
)
SELECT
    order_id,
    (row_number() OVER in_time)::INTEGER AS version_no,
    customer_id,
    order_date,
    status,
    ingested_at AS valid_from,
    lead(ingested_at) OVER in_time AS valid_to
FROM starts
WINDOW in_time AS (PARTITION BY order_id ORDER BY ingested_at)
