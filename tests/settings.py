"""Temporary configuration overrides for tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import SparkSession

from daybook.operators import skew


@contextmanager
def session_option(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Set a Spark session option and restore its previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small inputs: hot keys, shuffle joins, multiple partitions."""
    with (
        session_option(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        session_option(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        session_option(spark, "spark.sql.shuffle.partitions", 3),
        mock.patch.multiple(
            skew, HOT_KEY_ROWS=12, SAMPLE_FRACTION=1.0, MAX_BROADCAST_BYTES=0
        ),
    ):
        yield
