SELECT line_id, ${null_if_token: COLUMNS(* EXCLUDE (line_id, run_date))}, run_date FROM raw_orders
