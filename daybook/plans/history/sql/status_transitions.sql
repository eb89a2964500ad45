WITH instants AS (
    FROM ${clean_orders}
    WHERE order_id IS NOT NULL AND ingested_at IS NOT NULL AND status IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY order_id, ingested_at)
),
starts AS (
    FROM instants
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY ingested_at)
),
moves AS (
    SELECT
        order_id,
        status AS from_status,
        lead(status) OVER in_time AS to_status,
        epoch_us(lead(ingested_at) OVER in_time) - epoch_us(ingested_at) AS micros
    FROM starts
    WINDOW in_time AS (PARTITION BY order_id ORDER BY ingested_at)
)
SELECT
    from_status,
    to_status,
    count(*) AS transition_count,
    count(DISTINCT order_id) AS order_count,
    sum(micros)::DOUBLE / count(*) / 1e6 AS mean_seconds,
    median(micros) / 1e6 AS median_seconds
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
