SELECT line_id, nullif(COLUMNS(* EXCLUDE (line_id, run_date)), ''), run_date FROM ${trim_strings}
