SELECT
    *,
    row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC NULLS LAST, line_id) AS rn
FROM ${strict_casts}
