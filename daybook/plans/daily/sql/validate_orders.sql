SELECT * EXCLUDE (batch, run_date, duplicates_removed) FROM ${all_orders}
