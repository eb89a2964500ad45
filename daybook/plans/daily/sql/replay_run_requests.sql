WITH requests AS (
    SELECT
        request_id,
        coalesce(output_dir, 'output') AS output_dir,
        if(length(run_date) = 10, ${as_date: run_date}, NULL) AS run_date
    FROM run_requests
),
successes AS (FROM requests JOIN ${run_landed_batches} USING (run_date))
SELECT
    requests.request_id,
    requests.output_dir,
    CASE
        WHEN requests.run_date IS NULL THEN 'bad_run_date'
        WHEN state = 'ready' THEN 'succeeded'
        ELSE coalesce(state, 'missing_file')
    END AS outcome,
    held.run_date AS held_run_date,
    held.total_revenue AS held_revenue,
    held.rejected_orders + held.rejected_items AS held_rejects
FROM requests
LEFT JOIN ${dated_batch_scan} USING (run_date)
ASOF LEFT JOIN successes held
    ON held.output_dir = requests.output_dir AND requests.request_id >= held.request_id
