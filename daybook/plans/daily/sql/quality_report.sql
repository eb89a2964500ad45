WITH batches AS ${daily_batches}
SELECT batch AS run_date, * EXCLUDE (batch) FROM ${batch_figures}
