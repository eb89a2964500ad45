WITH batches AS ${daily_batches}
FROM ${batch_rejects}
