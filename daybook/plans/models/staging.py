"""Staging models and reports of the raw values that fail their strict casts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, trim, when

from daybook.functions.parsing import (
    Parser,
    parse_date,
    parse_number,
    parse_or_fail,
    parse_timestamp,
)
from daybook.operators.cleaning import get_string_columns
from daybook.operators.ordered import OrderedScan, scan_by_key
from daybook.operators.skew import find_hot_keys
from daybook.operators.versions import get_latest_versions, version_sort_key
from daybook.plans.book import union_sources
from daybook.sources.tables import RAW_ITEMS, RAW_ORDERS

ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "status", "ingested_at")
ITEM_COLUMNS = (
    "item_id",
    "order_id",
    "product_id",
    "quantity",
    "unit_price",
    "ingested_at",
)

_parse_decimal_10_2 = partial(parse_number, precision=10, scale=2)

ORDER_CASTS: Mapping[str, Parser] = {
    "order_date": parse_date,
    "ingested_at": parse_timestamp,
}
ITEM_CASTS: Mapping[str, Parser] = {
    "quantity": _parse_decimal_10_2,
    "unit_price": _parse_decimal_10_2,
    "ingested_at": parse_timestamp,
}


def trim_and_cast(
    raw_df: DataFrame, casts: Mapping[str, Parser], repair: bool = True
) -> DataFrame:
    """Trim strings and apply ``casts``. Failed casts yield null if ``repair`` is set, or else raise."""
    trimmed = raw_df.withColumns(
        {name: trim(name) for name in get_string_columns(raw_df)}
    )
    return trimmed.withColumns(
        {
            name: cast(col(name)) if repair else parse_or_fail(col(name), cast, name)
            for name, cast in casts.items()
        }
    )


def filter_nonblank_keys(raw_orders: DataFrame) -> DataFrame:
    """Drop raw orders whose ``order_id`` is null, empty or only spaces."""
    return raw_orders.filter(trim("order_id") != "")


def stage_versions(raw_orders: DataFrame, repair: bool = True) -> DataFrame:
    """Return all order versions with a non-blank key, cast to the staging schema."""
    keyed_orders = filter_nonblank_keys(raw_orders).select("line_id", *ORDER_COLUMNS)
    return trim_and_cast(keyed_orders, ORDER_CASTS, repair).withColumn(
        "status", lower("status")
    )


def stage_orders(raw_orders: DataFrame, repair: bool = True) -> DataFrame:
    """Return the latest staged version of each order, without validation."""
    return get_latest_versions(stage_versions(raw_orders, repair)).select(
        *ORDER_COLUMNS
    )


def stage_items(raw_items: DataFrame, repair: bool = True) -> DataFrame:
    """Cast all items to the staging schema."""
    return trim_and_cast(raw_items.select(*ITEM_COLUMNS), ITEM_CASTS, repair)


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view for use in ``spark.sql``, and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def stg_orders(spark: SparkSession, data_dir: str, repair: bool = True) -> DataFrame:
    """Register and return the ``stg_orders`` view."""
    return register_temp_view(
        stage_orders(RAW_ORDERS.read(spark, data_dir), repair), "stg_orders"
    )


def stg_order_items(
    spark: SparkSession, data_dir: str, repair: bool = True
) -> DataFrame:
    """Register and return the ``stg_order_items`` view."""
    return register_temp_view(
        stage_items(RAW_ITEMS.read(spark, data_dir), repair), "stg_order_items"
    )


def find_cast_errors(raw_df: DataFrame, casts: Mapping[str, Parser]) -> DataFrame:
    """Return each column's distinct uncastable values, with counts and first and last run dates."""
    invalid_values = raw_df.select(
        "run_date",
        *[
            when(cast(trim(name)).isNull(), col(name)).alias(name)
            for name, cast in casts.items()
        ],
    )
    return (
        invalid_values.unpivot("run_date", list(casts), "column_name", "raw_value")
        .filter(col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(
            count("*").alias("cell_count"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
        )
    )


def strict_cast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw value that would fail the staging casts with ``repair`` disabled."""
    return union_sources(
        find_cast_errors(RAW_ORDERS.read(spark, data_dir), ORDER_CASTS),
        find_cast_errors(RAW_ITEMS.read(spark, data_dir), ITEM_CASTS),
    )


def drop_blank_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw orders and drop those with a blank key, as staging does."""
    return filter_nonblank_keys(RAW_ORDERS.read(spark, data_dir))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the staging model's columns from the raw items, dropping any extra columns."""
    return RAW_ITEMS.read(spark, data_dir).select(*ITEM_COLUMNS)


def strict_casts(spark: SparkSession, data_dir: str, repair: bool = True) -> DataFrame:
    """Return all order versions cast to the staging schema, before deduplication."""
    return stage_versions(RAW_ORDERS.read(spark, data_dir), repair)


def rank_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a per-order row number ``rn`` to all staged versions; staging keeps ``rn = 1``."""

    def add_row_number(versions: DataFrame, scan: OrderedScan) -> DataFrame:
        return scan(versions, ["order_id"], [version_sort_key()]).withColumnRenamed(
            "position", "rn"
        )

    staged = stage_versions(RAW_ORDERS.read(spark, data_dir))
    return scan_by_key(staged, find_hot_keys(staged, ["order_id"]), add_row_number)
