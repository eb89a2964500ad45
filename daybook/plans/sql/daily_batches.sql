SELECT run_date AS batch, run_date FROM ${run_dates}
