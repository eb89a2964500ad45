WITH orphans AS MATERIALIZED (
    WITH batches AS ${daily_batches}
    SELECT *, row_number() OVER () AS orphan
    FROM ${batch_items}
    WHERE rejection_reason = 'orphan_item'
),
known AS (
    WITH batches AS ${growing_batches}
    FROM ${batch_orders} WHERE rejection_reason IS NULL
)
SELECT
    orphans.run_date,
    item_id,
    orphans.order_id,
    ${double: amount} AS amount,
    known.batch AS released_on,
    known.status AS order_status
FROM orphans
LEFT JOIN known ON known.order_id = orphans.order_id AND known.batch >= orphans.run_date
QUALIFY row_number() OVER (PARTITION BY orphan ORDER BY known.batch) = 1
