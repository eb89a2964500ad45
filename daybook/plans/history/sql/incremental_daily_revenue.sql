WITH batches AS (
    SELECT DISTINCT date_trunc('month', batch)::DATE AS batch, run_date FROM ${growing_batches}
)
SELECT batch AS load_month, order_date, ${double: total_revenue} AS total_revenue, orders_count
FROM ${batch_revenue}
