SELECT
    *,
    count(*) OVER (PARTITION BY batch, order_id) - 1 AS duplicates_removed,
    ${order_reason} AS rejection_reason
FROM ${clean_orders}
JOIN batches USING (run_date)
QUALIFY 1 = row_number() OVER (
    PARTITION BY batch, order_id ORDER BY ingested_at DESC NULLS LAST, line_id
)
