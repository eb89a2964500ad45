WITH tied AS (
    FROM ${clean_orders}
    WHERE order_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY ingested_at DESC NULLS LAST) = 1
)
SELECT
    order_id,
    ingested_at,
    count(*) AS tied_rows,
    count(DISTINCT (customer_id, order_date, status)) AS variant_count,
    min(line_id) AS kept_line_id,
    first(status ORDER BY line_id) AS kept_status,
    count(*) FILTER (status = 'completed') NOT IN (0, count(*)) AS completion_disputed
FROM tied
GROUP BY order_id, ingested_at
HAVING variant_count > 1
