WITH versions AS (
    SELECT
        *,
        min(ingested_at) FILTER (status = 'pending') OVER (PARTITION BY order_id) AS pending_since,
        max(ingested_at) OVER () AS latest
    FROM ${clean_orders}
    WHERE order_id IS NOT NULL AND ingested_at IS NOT NULL
)
SELECT
    order_id,
    pending_since,
    pending_since + INTERVAL 72 HOUR AS deadline,
    min(ingested_at) FILTER (status IN ('completed', 'cancelled') AND ingested_at >= pending_since)
        AS settled_at
FROM versions
GROUP BY order_id, pending_since
HAVING deadline < max(latest) AND (settled_at IS NULL OR settled_at > deadline)
