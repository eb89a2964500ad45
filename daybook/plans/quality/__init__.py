"""Data quality jobs that monitor input batches and report the effects of the daily job's rules."""
