SELECT line_id, ${trimmed: COLUMNS(* EXCLUDE (line_id, run_date))}, run_date FROM raw_orders
