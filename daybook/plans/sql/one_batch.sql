-- The batch_* statements apply the daily rules to each batch of a relation named batches.
SELECT 1 AS batch, run_date FROM ${run_dates} UNION ALL SELECT 1, NULL
