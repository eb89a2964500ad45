"""The daily job for single batches and backfills, and its stages as standalone jobs."""
