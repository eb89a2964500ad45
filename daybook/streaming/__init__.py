"""Structured Streaming jobs.

Orders can arrive months late, so no job uses a watermark and late data is never dropped. Each
job stores its checkpoint and tables under one ``state_dir`` and resumes from there.

Every module has a function that starts the job on streaming DataFrames, and a function taking
``(spark, data_dir)`` that streams all available data from the input tables and returns the result.
"""
