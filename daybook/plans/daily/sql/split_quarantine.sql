WITH batches AS ${one_batch}
FROM ${batch_rejects}
