SELECT run_date, * EXCLUDE (run_date, note), ${value_reason} AS rejection_reason FROM ${clean_items}
