SELECT * EXCLUDE (note, run_date) FROM raw_order_items
