"""Test that sketches and samples match exact results within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from daybook.operators import bloom
from daybook.plans.analytics.customers import approx_distinct_customers
from daybook.plans.analytics.periods import QUANTILES, approx_order_value_quantiles
from daybook.plans.quality.heavy_keys import approx_heavy_keys, find_heavy_keys
from daybook.plans.quality.orphans import approx_orphan_screen
from daybook.plans.quality.rejects import reject_review_sample
from tests.comparing import to_multiset, run_sql


@pytest.fixture(params=["messy", "sf0.01"])
def data_dir(request, messy_dir, sample_dir) -> str:
    return messy_dir if request.param == "messy" else sample_dir(request.param)


def test_approx_distinct_customers_within_tolerance(spark, data_dir):
    customers_by_date = defaultdict(list)
    for row in run_sql("validate_orders", data_dir).to_pylist():
        if row["rejection_reason"] is None:
            customers_by_date[row["order_date"]].append(row["customer_id"])

    estimates = approx_distinct_customers(spark, data_dir).collect()
    assert sorted(row.order_date for row in estimates) == sorted(customers_by_date)
    for order_date, order_count, daily_estimate, rolling_estimate in estimates:
        window_customers = {
            customer
            for day in customers_by_date
            if 0 <= (order_date - day).days < 28
            for customer in customers_by_date[day]
        }
        assert order_count == len(customers_by_date[order_date])
        assert daily_estimate == pytest.approx(
            len(set(customers_by_date[order_date])), rel=0.03, abs=1
        )
        assert rolling_estimate == pytest.approx(len(window_customers), rel=0.03, abs=1)


def test_approx_order_value_quantiles_within_rank_error(spark, data_dir):
    totals_by_month = defaultdict(list)
    for row in run_sql("order_revenue", data_dir).to_pylist():
        totals_by_month[row["order_date"].replace(day=1)].append(
            float(row["order_total"])
        )

    estimates = approx_order_value_quantiles(spark, data_dir).collect()
    assert sorted(row.order_month for row in estimates) == sorted(totals_by_month)
    for row in estimates:
        totals = sorted(totals_by_month[row.order_month])
        assert row.order_count == len(totals)
        for column, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.002) * len(totals)), 1)
            max_rank = min(math.ceil((quantile + 0.002) * len(totals)) + 1, len(totals))
            assert totals[min_rank - 1] <= row[column] <= totals[max_rank - 1]


def test_approx_heavy_keys_within_tolerance(spark, data_dir):
    items = run_sql("clean_items", data_dir)
    orders = run_sql("clean_orders", data_dir)
    heavy_keys = approx_heavy_keys(spark, data_dir).collect()
    for table, column in (
        (items, "order_id"),
        (items, "product_id"),
        (orders, "customer_id"),
    ):
        counts = Counter(table[column].drop_null().to_pylist())
        total = counts.total()
        reported = {
            row.key_value: row for row in heavy_keys if row.key_column == column
        }
        assert {key for key in counts if counts[key] >= 0.01 * total} <= reported.keys()
        for key, row in reported.items():
            assert row.total_rows == total and counts[key] >= 0.005 * total
            assert row.estimated_rows == pytest.approx(counts[key], abs=0.00125 * total)


def test_finds_heavy_keys_when_cardinality_far_exceeds_sketch_size(spark):
    row_id = col("id")
    key = (
        when(row_id % 100 == 0, "1%")
        .when(row_id % 250 == 1, "0.4%")
        .otherwise(F.hex(row_id))
    )
    keys_df = spark.range(300_000).select(
        lit("id").alias("key_column"), key.alias("key_value")
    )
    (row,) = find_heavy_keys(keys_df).collect()
    assert row.key_value == "1%" and row.estimated_rows == pytest.approx(3_000, abs=375)


@pytest.mark.parametrize("broadcast_blocks", [0, 10**6])
def test_approx_orphan_screen_misses_at_most_one_key(
    spark, data_dir, monkeypatch, broadcast_blocks
):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_BLOCKS", broadcast_blocks)
    unknown_keys = to_multiset(run_sql("unknown_order_keys", data_dir))
    reported = to_multiset(approx_orphan_screen(spark, data_dir))
    assert reported <= unknown_keys and len(unknown_keys - reported) <= 1 < len(
        unknown_keys
    )


def test_reject_review_sample_is_stratified_by_reason(spark, data_dir):
    ledger = run_sql("rejection_ledger", data_dir)
    sample_df = reject_review_sample(spark, data_dir)
    assert to_multiset(sample_df.select(ledger.column_names)) <= to_multiset(ledger)
    assert to_multiset(
        sample_df.select("rejection_reason", "sample_no", "population", "weight")
    ) == {
        (reason, i + 1, count, count / min(count, 25)): 1
        for reason, count in Counter(ledger["rejection_reason"].to_pylist()).items()
        for i in range(min(count, 25))
    }
