"""DataFrames derived from raw orders and items by applying the daily rules."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from daybook.functions.money import AMOUNT_TYPE
from daybook.functions.text import NULL_TOKENS
from daybook.operators import revenue
from daybook.operators.cleaning import (
    standardize_items,
    standardize_orders,
    filter_without_pushdown,
)
from daybook.operators.skew import (
    HotKeys,
    find_hot_keys,
    salted_join,
    prevent_broadcast,
)
from daybook.operators.validation import (
    CHECKED_ITEM_FIELDS,
    REASON_COLUMN,
    REQUIRED_ORDER_FIELDS,
    tag_items,
    tag_items_by_orphan_keys,
    tag_orders,
    filter_valid_rows,
)
from daybook.operators.versions import get_latest_versions
from daybook.sources.csv_files import ITEMS, ORDERS
from daybook.sources.tables import RAW_ITEMS, RAW_ORDERS


def union_sources(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Union order and item rows, adding a ``source_table`` column to identify their origin."""
    labeled_orders, labeled_items = (
        df.select(lit(name).alias("source_table"), "*")
        for name, df in ((ORDERS, orders), (ITEMS, items))
    )
    return labeled_orders.unionByName(labeled_items, allowMissingColumns=True)


class OrderBook:
    """Clean orders, deduplicate them to their latest version, then validate.

    The order of these steps matters: an invalid latest version supersedes a valid older one.

    ``line_id`` records the arrival order of the raw rows. With ``per_run_date``, each ``run_date``
    is a separate batch and versions are deduplicated only within it. Otherwise all rows form a
    single batch.
    """

    def __init__(
        self,
        raw_orders: DataFrame,
        per_run_date: bool = False,
        null_tokens: Sequence[str] = NULL_TOKENS,
    ):
        self.spark = raw_orders.sparkSession
        self.raw_orders = raw_orders
        self.null_tokens = null_tokens
        self.batch_keys = ["run_date"] if per_run_date else []
        self.keys = [*self.batch_keys, "order_id"]

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, per_run_date: bool = False
    ) -> "OrderBook":
        """Create an ``OrderBook`` from the raw orders in ``data_dir``."""
        return cls(RAW_ORDERS.read(spark, data_dir), per_run_date)

    @cached_property
    def versions(self) -> DataFrame:
        """All cleaned order versions, before deduplication."""
        return standardize_orders(self.raw_orders, self.null_tokens)

    @cached_property
    def whole_orders(self) -> DataFrame:
        """Each order's latest version with ``duplicates_removed`` and ``rejection_reason``."""
        return tag_orders(get_latest_versions(self.versions, self.keys))

    @cached_property
    def orders(self) -> DataFrame:
        """Like ``whole_orders``, with extra columns pruned to avoid reading or shuffling them."""
        columns = ("line_id", *REQUIRED_ORDER_FIELDS, "ingested_at", "run_date")
        pruned = self.versions.select(
            [name for name in self.versions.columns if name in columns]
        )
        return tag_orders(get_latest_versions(pruned, self.keys))

    @cached_property
    def valid_orders(self) -> DataFrame:
        """Orders of any status whose latest version passes validation."""
        return filter_valid_rows(self.orders)


class Book(OrderBook):
    """An ``OrderBook`` extended with line items.

    Items are never deduplicated, and join only to orders in the same batch.
    """

    def __init__(
        self,
        raw_orders: DataFrame,
        raw_items: DataFrame,
        per_run_date: bool = False,
        null_tokens: Sequence[str] = NULL_TOKENS,
    ):
        super().__init__(raw_orders, per_run_date, null_tokens)
        self.raw_items = raw_items

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, per_run_date: bool = False
    ) -> "Book":
        """Create a ``Book`` from the raw orders and items in ``data_dir``."""
        return cls(
            RAW_ORDERS.read(spark, data_dir),
            RAW_ITEMS.read(spark, data_dir),
            per_run_date,
        )

    @cached_property
    def run_dates(self) -> DataFrame:
        """The distinct run dates found in either input."""
        all_dates = self.raw_orders.select("run_date").union(
            self.raw_items.select("run_date")
        )
        return all_dates.distinct()

    @cached_property
    def items(self) -> DataFrame:
        """All cleaned items, before validation."""
        return standardize_items(self.raw_items, self.null_tokens)

    @cached_property
    def items_to_check(self) -> DataFrame:
        """Like ``items``, but only the columns used for validation are cleaned."""
        return standardize_items(self.raw_items, self.null_tokens, CHECKED_ITEM_FIELDS)

    @cached_property
    def hot_orders(self) -> HotKeys:
        """Hot order keys in ``items``. Detecting them triggers a Spark job over the key column."""
        return find_hot_keys(self.items, self.keys)

    @cached_property
    def tagged_items(self) -> DataFrame:
        """Every item with its ``rejection_reason``."""
        return tag_items(self.items, self.valid_orders, self.keys)

    @cached_property
    def revenue_lines(self) -> DataFrame:
        """The valid items of completed orders, with their amount, order date and customer."""
        line_items = self.of_completed_orders(revenue.get_priced_items(self.items))
        return line_items.withColumn("amount", col("amount").cast(AMOUNT_TYPE))

    @cached_property
    def order_products(self) -> DataFrame:
        """``revenue_lines`` aggregated by order and product, including null product IDs."""
        totals = revenue.aggregate_line_items(
            self.items,
            [*self.keys, "product_id"],
            F.sum("quantity").alias("units"),
            F.max("quantity").alias("largest_quantity"),
        )
        return self.of_completed_orders(totals)

    @cached_property
    def order_revenue(self) -> DataFrame:
        """The exact total of each completed order that has a valid item."""
        return revenue.order_totals(self.valid_orders, self.items, self.keys)

    @cached_property
    def daily_revenue(self) -> DataFrame:
        """Revenue, rounded to cents, and order count per order date."""
        return revenue.round_daily_revenue(
            revenue.daily_totals(self.order_revenue, self.batch_keys)
        )

    def rejected_items(self, orphan_keys: DataFrame) -> DataFrame:
        """Return the cleaned items to quarantine, given the distinct keys of orphan items.

        Columns not used for validation are cleaned last, and only for rejected rows. Cleaning them
        all before the join would also make the generated method too large for the JVM to compile.
        """
        tagged = tag_items_by_orphan_keys(self.items_to_check, orphan_keys)
        rejected = filter_without_pushdown(tagged, col(REASON_COLUMN).isNotNull())
        unchecked_columns = set(self.raw_items.columns) - set(CHECKED_ITEM_FIELDS)
        return standardize_items(rejected, self.null_tokens, unchecked_columns)

    def of_completed_orders(self, items: DataFrame) -> DataFrame:
        """Filter to the items of valid, completed orders and add the order date and customer."""
        orders = revenue.completed(self.valid_orders)
        orders = orders.select(*self.keys, "order_date", "customer_id")
        return salted_join(
            items, prevent_broadcast(orders), self.keys, hot=self.hot_orders
        )

    def join_valid_orders(self, totals: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``totals``, pre-aggregated to a few rows per order, to the valid orders."""
        return totals.join(prevent_broadcast(self.valid_orders), self.keys, how)
