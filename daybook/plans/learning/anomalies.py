"""Detect anomalous batches by how far their quality metrics deviate from the baseline.

The score is a Mahalanobis distance, so it also rises when normally correlated metrics diverge,
even if each stays within its usual range.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    col,
    collect_list,
    flatten,
    greatest,
    least,
    lit,
    log1p,
    median,
    posexplode,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    weekday,
    zip_with,
)

from daybook.functions.money import null_to_zero, ratio
from daybook.plans.book import Book
from daybook.plans.daily.backfill import compute_quality_metrics
from daybook.session import checkpoint

ANOMALY_THRESHOLD = 2.0

# These counts are monitored as a fraction of their input row count.
_ORDER_COUNTS = (
    "duplicate_orders",
    "null_customer_id",
    "null_order_date",
    "null_status",
)
_ITEM_COUNTS = ("null_quantity", "invalid_unit_price", "orphan_items")
# Volume metrics are monitored on a log scale.
_VOLUME_METRICS = ("input_orders", "input_items", "total_orders_count", "total_revenue")

# Ratio of standard deviation to median absolute deviation (MAD) for normally distributed data.
_MAD_TO_STDDEV = 1.4826
# Prevents an infinite z-score when a previously constant metric changes slightly.
_MIN_STDDEV = 0.01
# Z-scores are clipped to this magnitude so that past anomalies don't create spurious correlation.
_Z_SCORE_CLIP = 3.0
_SHRINKAGE = 0.05


def score_batches(
    metrics: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each batch's ``anomaly_score`` (about 1 if normal) and its most anomalous metric."""
    batches = checkpoint(_compute_robust_z_scores(metrics))
    whitening_matrix = lit(_fit_whitening_matrix(batches).tolist())
    whitened = transform(whitening_matrix, lambda row: _dot(row, col("deviations")))
    score = sqrt(_dot(whitened, whitened) / size("deviations"))
    return batches.withColumn("anomaly_score", score).select(
        "run_date",
        "anomaly_score",
        (col("anomaly_score") > threshold).alias("is_anomalous"),
        col("leading.figure").alias("leading_figure"),
        col("leading.deviation").alias("leading_deviation"),
    )


def batch_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every run date against the history of all quality reports."""
    return score_batches(
        compute_quality_metrics(Book.read(spark, data_dir, per_run_date=True))
    )


def _variance_stabilized_metrics() -> dict[str, Column]:
    """Return variance-stabilized metrics: log for volumes and arcsine square root for rates."""
    stabilized = {name: log1p(greatest(name, lit(0))) for name in _VOLUME_METRICS}
    for total, counts in (
        ("input_orders", _ORDER_COUNTS),
        ("input_items", _ITEM_COUNTS),
    ):
        stabilized |= {
            name: asin(sqrt(ratio(col(name), col(total)))) for name in counts
        }
    return stabilized


def _compute_robust_z_scores(metrics: DataFrame) -> DataFrame:
    """Compute each batch's robust z-scores relative to each metric's day-of-week median."""
    stabilized = _variance_stabilized_metrics()
    weekday_window = Window.partitionBy("figure", weekday("run_date"))
    robust_stddev = (
        median(F.abs("residual")).over(Window.partitionBy("figure")) * _MAD_TO_STDDEV
    )
    z_score = null_to_zero(col("residual") / greatest(robust_stddev, lit(_MIN_STDDEV)))
    z_scores_by_metric = sort_array(collect_list(struct("figure", "deviation")))
    return (
        metrics.withColumns(stabilized)
        .unpivot("run_date", list(stabilized), "figure", "value")
        .withColumn("residual", col("value") - median("value").over(weekday_window))
        .withColumn("deviation", z_score)
        .groupBy("run_date")
        .agg(
            z_scores_by_metric["deviation"].alias("deviations"),
            F.max(struct(F.abs("deviation"), "figure", "deviation")).alias("leading"),
        )
    )


def _fit_whitening_matrix(batches: DataFrame) -> np.ndarray:
    """Fit the whitening matrix that decorrelates the z-scores of normal batches."""
    identity = np.identity(len(_VOLUME_METRICS + _ORDER_COUNTS + _ITEM_COUNTS))
    clipped = transform(
        "deviations", lambda z: signum(z) * least(F.abs(z), lit(_Z_SCORE_CLIP))
    )
    outer_product = flatten(
        transform(clipped, lambda a: transform(clipped, lambda b: a * b))
    )
    covariance = identity.copy()
    for index, mean in (
        batches.select(posexplode(outer_product)).groupBy("pos").avg("col").collect()
    ):
        covariance.flat[index] = mean
    return np.linalg.inv(
        np.linalg.cholesky((1 - _SHRINKAGE) * covariance + _SHRINKAGE * identity)
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
