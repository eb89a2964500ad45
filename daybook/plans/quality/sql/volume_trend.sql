WITH calendar AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS day
    FROM ${run_dates}
),
counts (source_table, run_date, row_count) AS (
    SELECT 'orders', day, (SELECT count(*) FROM raw_orders WHERE run_date = day) FROM calendar
    UNION ALL
    SELECT 'order_items', day, (SELECT count(*) FROM raw_order_items WHERE run_date = day)
    FROM calendar
),
compared AS (
    SELECT today.*, if(count(*) = 4, median(earlier.row_count), NULL) AS baseline
    FROM counts today
    LEFT JOIN counts earlier
        ON earlier.source_table = today.source_table
        AND today.run_date - earlier.run_date IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT
    *,
    row_count / nullif(baseline, 0) AS ratio,
    CASE
        WHEN row_count = 0 THEN 'missing'
        WHEN ratio < 0.5 THEN 'low'
        WHEN ratio > 1.5 THEN 'high'
        ELSE 'normal'
    END AS signal
FROM compared
