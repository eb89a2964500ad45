WITH figures AS MATERIALIZED ${quality_report},
rates (run_date, metric, affected_rows, input_rows, threshold) AS (
    SELECT run_date, 'duplicate_orders', duplicate_orders, input_orders, 0.35 FROM figures
    UNION ALL SELECT run_date, 'rejected_orders', rejected_orders, input_orders, 0.10 FROM figures
    UNION ALL SELECT run_date, 'rejected_items', rejected_items, input_items, 0.30 FROM figures
    UNION ALL SELECT run_date, 'orphan_items', orphan_items, input_items, 0.25 FROM figures
)
SELECT * EXCLUDE (threshold), affected_rows / input_rows AS rate, threshold::DOUBLE AS threshold
FROM rates
WHERE affected_rows > rates.threshold * input_rows
UNION ALL SELECT run_date, 'no_orders', 0, 0, NULL, NULL FROM figures WHERE input_orders = 0
UNION ALL SELECT run_date, 'no_items', 0, 0, NULL, NULL FROM figures WHERE input_items = 0
