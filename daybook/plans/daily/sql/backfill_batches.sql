WITH batches AS ${daily_batches}
SELECT batch AS run_date, order_date, ${double: total_revenue} AS total_revenue, orders_count
FROM ${batch_revenue}
