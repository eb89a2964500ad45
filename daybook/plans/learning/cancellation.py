"""Predict which pending orders will be cancelled.

Features use only the data available while an order is pending: its items, its first pending
version, and the outcomes of the customer's earlier orders.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    floor,
    greatest,
    isnull,
    lit,
    log1p,
    pmod,
    sequence,
    struct,
    transform,
    unix_seconds,
    when,
)

from daybook.functions.money import null_to_zero
from daybook.operators.revenue import (
    CANCELLED,
    COMPLETED,
    PENDING,
    aggregate_line_items,
)
from daybook.operators.skew import salted_join, prevent_broadcast
from daybook.operators.validation import is_valid_order
from daybook.operators.versions import version
from daybook.plans.book import Book
from daybook.session import checkpoint, create_empty_df, new_scratch_path
from daybook.sources.formats import PARQUET

TEST_START_DATE = date(2025, 2, 1)
# Smooth each customer's cancellation rate towards the global rate with this many pseudo-orders.
SMOOTHING_ORDERS = 10

_CUSTOMER_SCHEMA = "customer_id string, settled bigint, excess_cancelled double"


@dataclass(frozen=True)
class CancellationModel:
    """A logistic regression model and per-customer excess cancellations (actual minus expected).

    An untrained model has neither and predicts a probability of 0.5 for every order.
    """

    regression: LogisticRegressionModel | None
    customers: DataFrame

    @classmethod
    def learn(cls, settled_orders: DataFrame) -> "CancellationModel":
        """Train on orders with a known ``was_cancelled``, provided both classes are present."""
        labelled = settled_orders.withColumn(
            "label", col("was_cancelled").cast("double")
        )
        base_rate = labelled.agg(avg("label")).first()[0]
        if base_rate in (None, 0, 1):
            return cls(
                None, create_empty_df(settled_orders.sparkSession, _CUSTOMER_SCHEMA)
            )
        residual = col("label") - base_rate
        customer_stats = labelled.groupBy("customer_id").agg(
            count("*").alias("settled"), F.sum(residual).alias("excess_cancelled")
        )
        # Leave-one-out encoding: exclude each order from its customer's stats to avoid target leakage.
        features = _build_features(
            col("excess_cancelled") - residual, col("settled") - 1
        )
        training_data = salted_join(
            labelled, customer_stats, ["customer_id"], "left"
        ).select("label", features)
        return cls(
            LogisticRegression(regParam=0.01, tol=1e-4).fit(training_data),
            customer_stats,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CancellationModel":
        """Load a model written by ``save``."""
        customer_stats = PARQUET.read(spark, f"{path}/customers", _CUSTOMER_SCHEMA)
        if customer_stats.isEmpty():
            return cls(None, customer_stats)
        return cls(LogisticRegressionModel.load(f"{path}/regression"), customer_stats)

    def save(self, path: str) -> None:
        """Save the model, overwriting any existing one."""
        if self.regression is not None:
            self.regression.write().overwrite().save(f"{path}/regression")
        PARQUET.replace(self.customers, f"{path}/customers")

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``cancel_probability`` to rows from ``get_ever_pending_orders``."""
        if self.regression is None:
            return orders.withColumn("cancel_probability", lit(0.5))
        features = _build_features(col("excess_cancelled"), col("settled"))
        scoring_data = salted_join(
            orders, self.customers, ["customer_id"], "left"
        ).select("*", features)
        # Round because the last digits vary with the order in which the training tasks finish.
        probability = F.round(vector_to_array(col("probability"))[1], 6)
        scored = self.regression.transform(scoring_data)
        return scored.select(*orders.columns, probability.alias("cancel_probability"))


def get_ever_pending_orders(book: Book) -> DataFrame:
    """Return each valid order that was ever pending, with its model inputs and outcome."""
    pending_version = struct(
        isnull("ingested_at"), "ingested_at", "line_id", "customer_id"
    )
    orders = book.versions.groupBy("order_id").agg(
        F.min(
            version("order_date", "status", is_valid_order().alias("is_valid"))
        ).alias("newest"),
        F.min(when(col("status") == PENDING, pending_version)).alias("pending"),
    )
    status = col("newest.status")
    return (
        orders.filter(col("newest.is_valid") & col("pending").isNotNull())
        .join(
            prevent_broadcast(aggregate_line_items(book.items, ["order_id"])),
            "order_id",
            "left",
        )
        .select(
            "order_id",
            "pending.customer_id",
            "pending.ingested_at",
            "line_count",
            "amount",
            "newest.order_date",
            when(status.isin(CANCELLED, COMPLETED), status == CANCELLED).alias(
                "was_cancelled"
            ),
        )
    )


def predict_cancellation(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    test_from: date = TEST_START_DATE,
) -> DataFrame:
    """Train on settled orders dated before ``test_from``, save the model, and score all splits.

    Without usable training data, the saved model predicts 0.5 for every order.
    """
    split = (
        when(col("was_cancelled").isNull(), "open")
        .when(col("order_date") < test_from, "train")
        .otherwise("test")
    )
    orders = checkpoint(
        get_ever_pending_orders(Book.read(spark, data_dir)).withColumn("split", split)
    )
    model = CancellationModel.learn(orders.filter(col("split") == "train"))
    model.save(model_dir or new_scratch_path(spark, "cancellation-model"))
    return model.score(orders).select(
        "order_id", "split", "was_cancelled", "cancel_probability"
    )


def _build_features(excess_cancelled: Column, settled_count: Column) -> Column:
    """Build the feature vector: order size and amount, customer history, one-hot UTC ingestion hour."""
    hour = floor(pmod(unix_seconds("ingested_at"), 86_400) / 3_600)
    hour_one_hot = transform(
        sequence(lit(0), lit(23)), lambda x: hour.eqNullSafe(x).cast("double")
    )
    numeric_features = array(
        log1p(null_to_zero("line_count")),
        log1p(greatest("amount", lit(0))),
        null_to_zero(excess_cancelled / (settled_count + SMOOTHING_ORDERS)),
    )
    return array_to_vector(concat(numeric_features, hour_one_hot)).alias("features")
