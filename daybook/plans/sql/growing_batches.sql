-- Each run date together with all earlier ones.
SELECT later.run_date AS batch, earlier.run_date
FROM ${run_dates} later
JOIN ${run_dates} earlier ON earlier.run_date <= later.run_date
