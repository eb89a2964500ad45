WITH batches AS ${one_batch}
SELECT * EXCLUDE (batch) FROM ${batch_figures}
