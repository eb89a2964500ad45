"""Estimate the value of items rejected for an invalid unit price."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    percentile,
    percentile_approx,
    unix_date,
    when,
)

from daybook.operators.validation import (
    INVALID_UNIT_PRICE,
    REASON_COLUMN,
    tag_item_values,
)
from daybook.plans.daily.stages import clean_items
from daybook.session import checkpoint

# With fewer samples than this, a single discount or typo could determine a day's median.
MIN_PRICE_SAMPLES = 5
PRICE_WINDOW_DAYS = 7
_MEDIAN_ACCURACY = 1_000


def estimate_prices(items: DataFrame) -> DataFrame:
    """Impute the price and amount of items with an invalid price, per product and run date.

    Prices change over time and contain outliers, so the estimate is a median at the finest level
    with enough data. It uses the product's valid prices on the same day, then on nearby days, then
    on any day, and finally falls back to the prices of all products.
    """
    reason = col(REASON_COLUMN)
    valid_price = when(reason.isNull(), col("unit_price").cast("double"))
    rejected_units = when(reason == INVALID_UNIT_PRICE, col("quantity"))
    daily_stats = checkpoint(
        tag_item_values(items.filter(col("product_id").isNotNull()))
        .groupBy("product_id", "run_date")
        .agg(
            count(valid_price).alias("prices"),
            percentile_approx(valid_price, 0.5, _MEDIAN_ACCURACY).alias("price"),
            count(rejected_units).alias("item_count"),
            F.sum(rejected_units).cast("double").alias("units"),
        )
    )
    product_window = Window.partitionBy("product_id")
    rolling_window = product_window.orderBy(unix_date("run_date")).rangeBetween(
        -PRICE_WINDOW_DAYS, PRICE_WINDOW_DAYS
    )
    weighted_median = percentile("price", 0.5, col("prices"))
    estimated_price = coalesce(
        when(col("prices") >= MIN_PRICE_SAMPLES, col("price")),
        when(
            F.sum("prices").over(rolling_window) >= MIN_PRICE_SAMPLES,
            weighted_median.over(rolling_window),
        ),
        weighted_median.over(product_window),
        daily_stats.agg(percentile_approx("price", 0.5, _MEDIAN_ACCURACY)).scalar(),
    )
    return (
        daily_stats.withColumn("estimated_price", estimated_price)
        .drop("prices", "price")
        .filter(col("item_count") > 0)
        .withColumn("estimated_amount", col("units") * col("estimated_price"))
    )


def estimate_rejected_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value of items quarantined for an invalid unit price."""
    return estimate_prices(clean_items(spark, data_dir))
