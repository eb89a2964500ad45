WITH batches AS ${growing_batches},
known AS MATERIALIZED ${batch_revenue},
successors AS (SELECT run_date, lead(run_date) OVER (ORDER BY run_date) AS next FROM ${run_dates}),
known_before AS (
    SELECT known.* REPLACE (next AS batch)
    FROM known
    JOIN successors ON run_date = batch
    WHERE next IS NOT NULL
)
SELECT
    batch AS run_date,
    order_date,
    ${double: coalesce(known.exact_revenue, 0) - coalesce(known_before.exact_revenue, 0)}
        AS revenue_change,
    coalesce(known.orders_count, 0) - coalesce(known_before.orders_count, 0) AS orders_change,
    ${double: coalesce(known.exact_revenue, 0)} AS revenue_after,
    coalesce(known.orders_count, 0) AS orders_after
FROM known
FULL JOIN known_before USING (batch, order_date)
WHERE revenue_change <> 0 OR orders_change <> 0
