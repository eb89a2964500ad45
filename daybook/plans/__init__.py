"""Batch jobs.

Each job is a function ``(spark, data_dir)`` that reads the tables in ``daybook.sources.tables``.
Its logic is in a separate function that takes DataFrames or a ``Book``, for use with other sources.
Jobs that write also accept an output directory, which defaults to a new scratch directory.
"""
