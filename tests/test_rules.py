"""Tests for each business rule and for differences between the daily job and warehouse models."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from daybook.plans.book import Book
from daybook.plans.daily import backfill, stages, steps
from daybook.plans.models import audits, mart, staging
from tests.comparing import assert_same_rows, to_multiset
from tests.shop import DAY, item, order, write_tables

LATER = "2024-01-01T13:00:00Z"


@pytest.fixture
def shop(tmp_path):
    return lambda orders, items=(): write_tables(
        tmp_path, raw_orders=orders, raw_order_items=items
    )


def collect_column(df, column) -> list:
    return [row[column] for row in df.collect()]


def test_dedup_keeps_latest_version_and_breaks_ties_by_first_line(spark, shop):
    data_dir = shop(
        [
            order("zones", ingested_at="2024-01-01T08:00:00+07:00"),
            order("zones", ingested_at="2024-01-01T02:00:00Z", note="wins"),
            order("tie", note="wins"),
            order("tie"),
            order("untimed", ingested_at="soon"),
            order("untimed", ingested_at="1901-01-01", note="wins"),
            order("never timed", ingested_at=None, note="wins"),
            order("never timed", ingested_at=None),
        ]
    )
    latest_df = stages.dedup_latest(spark, data_dir)
    assert to_multiset(latest_df.select("note", "duplicates_removed")) == {
        ("wins", 1): 4
    }


def test_dedup_matches_keys_exactly_and_groups_null_keys(spark, shop):
    data_dir = shop(
        [order(key) for key in ("a1", None, "1", "  ", "A1", "01", "NA", " 1\t")]
    )
    latest_df = stages.dedup_latest(spark, data_dir).select(
        "order_id", "duplicates_removed"
    )
    assert latest_df.collect() == [("01", 0), ("1", 1), ("A1", 0), ("a1", 0), (None, 2)]


def test_invalid_latest_version_supersedes_valid_version(spark, shop):
    book = Book.read(
        spark,
        shop([order("1"), order("1", customer_id=" ", ingested_at=LATER)], [item("1")]),
    )
    assert collect_column(book.orders, "rejection_reason") == ["null_customer_id"]
    assert collect_column(book.tagged_items, "rejection_reason") == ["orphan_item"]
    assert book.daily_revenue.isEmpty()


def test_rejection_reason_is_first_failed_rule(spark, shop):
    data_dir = shop(
        [
            order("1", order_date="2024-02-30", status=None),
            order("2", status="cancelled"),
        ],
        [
            item("nobody", item_id="all three", quantity="two", unit_price="0"),
            item("nobody", item_id="last two", unit_price=" NaN "),
            item(None, item_id="no key"),
            item("2", item_id="cancelled", quantity="-1.5"),
        ],
    )
    book = Book.read(spark, data_dir)
    assert set(collect_column(book.orders, "rejection_reason")) == {
        "null_order_date",
        None,
    }
    assert dict(book.tagged_items.select("item_id", "rejection_reason").collect()) == {
        "all three": "null_quantity",
        "last two": "invalid_unit_price",
        "no key": "orphan_item",
        "cancelled": None,
    }


def test_revenue_counts_only_completed_orders_with_valid_items(spark, shop):
    orders = [
        order(key) for key in ("twice", "zero", "all rejected", "no items", "cancelled")
    ]
    data_dir = shop(
        [*orders, order("cancelled", status="cancelled", ingested_at=LATER)],
        [
            item("twice"),
            item("twice"),
            item("zero", quantity="0"),
            item("all rejected", unit_price="-5"),
            item("cancelled"),
        ],
    )
    assert stages.daily_revenue(spark, data_dir).collect() == [(DAY, 20.0, 2)]


def test_revenue_is_rounded_once_per_day_before_totaling(spark, shop):
    data_dir = shop(
        [order("1"), order("2", order_date="2024-01-02")],
        [item(key, unit_price="0.004") for key in "11112222"],
    )
    assert collect_column(stages.daily_revenue(spark, data_dir), "total_revenue") == [
        0.02,
        0.02,
    ]
    assert steps.output_totals(spark, data_dir).collect() == [(2, 0.04, 2)]
    assert mart.mart_daily_revenue(spark, data_dir).isEmpty()


def test_backfill_processes_batches_in_isolation(spark, shop):
    data_dir = shop([order("1")], [item("1", run_date=date(2024, 1, 2))])
    assert collect_column(
        backfill.rejection_ledger(spark, data_dir), "rejection_reason"
    ) == ["orphan_item"]
    assert stages.daily_revenue(spark, data_dir).collect() == [(DAY, 10.0, 1)]


def test_models_keep_rows_rejected_by_daily_job(spark, shop):
    data_dir = shop(
        [order("1", customer_id="  "), order("NA"), order("  "), order(None)],
        [item("1", quantity="0.125", unit_price="0.25"), item("NA")],
    )
    assert stages.daily_revenue(spark, data_dir).isEmpty()
    assert mart.mart_daily_revenue(spark, data_dir).collect() == [
        (DAY, Decimal("10.0325"), 2)
    ]
    assert collect_column(
        spark.sql("SELECT * FROM stg_orders ORDER BY 1"), "customer_id"
    ) == ["", "C1"]
    assert spark.table("mart_daily_revenue").count() == 1


def test_audits_are_independent(spark, shop):
    data_dir = shop(
        [order("1", status=None)], [item("1"), item("nobody", quantity=None)]
    )
    assert audits.staging_audits(spark, data_dir).collect() == [(1, 0, 1, 1)]
    versions_df = staging.stage_versions(
        Book.read(spark, shop([order("1")])).raw_orders
    )
    assert (
        audits.run_audits(versions_df, spark.table("stg_order_items"))
        .first()
        .duplicate_order_keys
        == 1
    )


def test_models_raise_on_malformed_values_without_repair(spark, shop):
    data_dir = shop([order("1", order_date=None)], [item("1", unit_price=" 2.5 ")])
    assert staging.stg_orders(spark, data_dir, repair=False).first().order_date is None
    assert staging.stg_order_items(
        spark, data_dir, repair=False
    ).first().unit_price == Decimal("2.5")
    data_dir = shop([order("2", order_date="2024-02-30")], [item("2", quantity="")])
    with pytest.raises(SparkRuntimeException, match="order_date: '2024-02-30'"):
        staging.stg_orders(spark, data_dir, repair=False).collect()
    with pytest.raises(SparkRuntimeException, match="quantity: ''"):
        staging.stg_order_items(spark, data_dir, repair=False).collect()


def test_quality_metrics_reconcile_with_raw_row_counts(spark, sample_dir):
    book = Book.read(spark, sample_dir("sf0.001"), per_run_date=True)
    metrics_df = backfill.compute_quality_metrics(book)
    for table, raw_df in (("orders", book.raw_orders), ("items", book.raw_items)):
        total = sum(
            col(f"{outcome}_{table}") for outcome in ("duplicate", "rejected", "valid")
        )
        counts_df = metrics_df.select("run_date", total.alias("count")).filter(
            "count > 0"
        )
        assert_same_rows(counts_df, raw_df.groupBy("run_date").count())


def test_revenue_is_unaffected_by_row_order_and_duplicate_versions(spark, messy_dir):
    book = Book.read(spark, messy_dir)
    duplicates_df = book.raw_orders.withColumn("line_id", col("line_id") + 10**9)
    shuffled = Book(
        duplicates_df.union(book.raw_orders).repartition(7),
        book.raw_items.repartition(5),
    )
    assert_same_rows(shuffled.daily_revenue, book.daily_revenue)


@pytest.mark.parametrize(
    "job", [stages.daily_revenue, steps.sort_by_date, mart.mart_daily_revenue]
)
def test_output_is_sorted_by_order_date(spark, messy_dir, as_at_scale, job):
    dates = collect_column(job(spark, messy_dir), "order_date")
    assert len(dates) > 3 and dates == sorted(dates)


def test_versions_are_sorted_latest_first(spark, shop):
    rows = [
        order("1", ingested_at=LATER),
        order("1"),
        order("1", ingested_at=None),
        order(None),
    ]
    versions_df = steps.sort_versions(spark, shop(rows[::-1]))
    assert collect_column(versions_df, "line_id") == [row["line_id"] for row in rows]
