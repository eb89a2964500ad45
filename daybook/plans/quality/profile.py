"""Per-batch profiling of raw columns for missing, padded and unparseable values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, unix_micros, when

from daybook.functions.parsing import Parser
from daybook.functions.text import clean_text
from daybook.operators.cleaning import ITEM_PARSERS, ORDER_PARSERS, get_string_columns
from daybook.plans.book import union_sources
from daybook.sources.tables import RAW_ITEMS, RAW_ORDERS


def profile_columns(raw_df: DataFrame, parsers: Mapping[str, Parser]) -> DataFrame:
    """Compute profile statistics per run date and string column in a single scan.

    Pre-aggregating by cleaned value distributes the exact distinct count across all tasks, even
    for a single very large batch.
    """
    unpivoted = raw_df.unpivot(
        "run_date", get_string_columns(raw_df), "column_name", "cell"
    )
    value = col("text")
    for name, parser in parsers.items():
        value = when(col("column_name") == name, _canonicalize(name, parser)).otherwise(
            value
        )
    value_stats = (
        unpivoted.withColumn("text", clean_text(col("cell")))
        .groupBy("run_date", "column_name", value.alias("value"))
        .agg(
            count("*").alias("cells"),
            count("text").alias("filled"),
            count_if(col("text") != col("cell")).alias("padded"),
            F.max(length("cell")).alias("length"),
        )
    )
    unparsed_count = when(col("value").isNull(), col("filled")).otherwise(0)
    return value_stats.groupBy("run_date", "column_name").agg(
        F.sum("cells").alias("row_count"),
        F.sum(col("cells") - col("filled")).alias("missing_count"),
        F.sum("padded").alias("padded_count"),
        F.sum(unparsed_count).alias("unparsed_count"),
        count("value").alias("distinct_count"),
        F.max("length").alias("max_length"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, padded, unparseable and distinct values per raw column and batch."""
    orders = profile_columns(RAW_ORDERS.read(spark, data_dir), ORDER_PARSERS)
    items = profile_columns(RAW_ITEMS.read(spark, data_dir), ITEM_PARSERS)
    return union_sources(orders, items)


def _canonicalize(column_name: str, parser: Parser) -> Column:
    """Parse the ``text`` column and return a canonical string that is unique to each value."""
    value = parser(col("text"))
    # Formatted timestamps are ambiguous if the session time zone observes daylight saving time.
    return (unix_micros(value) if column_name == "ingested_at" else value).cast(
        "string"
    )
