"""Cluster customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
    transform,
)

from daybook.plans.analytics.customers import summarize_customers
from daybook.plans.book import Book
from daybook.session import checkpoint

NUM_SEGMENTS = 5
CELLS_PER_STDDEV = 20
# Fixed so that seeded centroid initialization is the same on every Spark cluster.
_CELL_PARTITIONS = 4


def segment_customers(
    customers: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Add a k-means ``segment`` based on standardized recency, log order count and log revenue.

    K-means makes many passes, so it is trained on a fine grid weighted by customer count, whose size
    doesn't grow with the data. Integer coordinates also keep its sums exact, making the result
    deterministic. Each customer is then assigned using their unrounded coordinates.
    """
    coordinates = [
        col("recency_days"),
        ln("order_count"),
        log1p(greatest("revenue", lit(0))),
    ]
    points = customers.withColumn("point", _scale_to_grid(customers, coordinates))
    cells = checkpoint(
        points.groupBy(transform("point", lambda x: F.round(x)).alias("point"))
        .count()
        .repartition(_CELL_PARTITIONS, "point")
        .sortWithinPartitions("point")
    )
    k = min(num_segments, cells.count())
    if k < 2:
        return customers.withColumn("segment", lit(0))
    features = {"features": array_to_vector(col("point"))}
    kmeans = KMeans(
        k=k, seed=seed, maxIter=100, tol=0.2, weightCol="count", predictionCol="segment"
    )
    model = kmeans.fit(cells.withColumns(features))
    return model.transform(points.withColumns(features)).drop("point", "features")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five segments."""
    customers = summarize_customers(Book.read(spark, data_dir).order_revenue)
    return segment_customers(
        customers.select("customer_id", "recency_days", "order_count", "revenue")
    )


def _scale_to_grid(df: DataFrame, coordinates: list[Column]) -> Column:
    """Standardize the coordinates over ``df`` and scale to grid units; constant ones become 0."""
    stats = df.agg(
        *[struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in coordinates]
    ).first()
    return array(
        *[
            (x - mean) * (CELLS_PER_STDDEV / stddev) if has_variance else lit(0.0)
            for x, (mean, stddev, has_variance) in zip(coordinates, stats)
        ]
    )
