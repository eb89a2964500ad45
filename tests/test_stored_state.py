"""Tests for stored tables and the jobs that write them: incremental loads, failures and reruns."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import isnull, lit

from daybook.plans.history.as_known import revenue_restatements
from daybook.plans.history.current_orders import (
    CURRENT_ORDERS,
    KEYLESS_ORDERS,
    upsert_orders,
)
from daybook.plans.history.running_revenue import (
    DAILY_REVENUE,
    incremental_daily_revenue,
)
from daybook.plans.publishing.gated_revenue import (
    PUBLISHED_REVENUE,
    publish_gated_revenue,
)
from daybook.plans.publishing.monthly_tables import publish_partitioned_tables
from daybook.plans.publishing.reporting_database import publish_revenue_to_database
from daybook.plans.quality.monitoring import quality_alerts
from daybook.plans.quality.orphans import recover_orphans
from daybook.sources import store as store_module
from daybook.sources.journal import Journal
from daybook.sources.storage import Location
from daybook.sources.store import Store, StoredTable
from tests.comparing import to_multiset
from tests.shop import DAY, item, order, write_tables

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
PRICES = StoredTable("prices", "product string, price int", keys=("product",))


def fail(*_, **__):
    raise ConnectionError("stopped by the test")


def test_snapshot_history_reflects_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_TABLE", 2)
    changes = [{"a": 1, "b": 1}, {"a": 2, "c": 2}, {"b": None}, {"b": 4, "c": None}]
    expected = [
        {"a": 1, "b": 1},
        {"a": 2, "b": 1, "c": 2},
        {"a": 2, "c": 2},
        {"a": 2, "b": 4},
    ]
    store = Store(spark, str(tmp_path))
    for change in changes:
        updates_df = spark.createDataFrame(change.items(), PRICES.schema)
        with store.increment() as increment:
            increment.upsert(PRICES, updates_df, remove_if=isnull("price"))

    history = Store(spark, str(tmp_path)).history()
    assert [dict(snapshot.read(PRICES).collect()) for snapshot in history] == expected


def test_reopened_journal_resumes_from_last_entry(spark, tmp_path):
    for entry_count in range(10):
        journal = Journal(Location(spark, str(tmp_path)))
        assert journal.length == entry_count == journal.latest().get("entries", 0)
        journal.append({"entries": entry_count + 1})


def test_journal_rejects_concurrent_writer(spark, tmp_path):
    first, second = (Journal(Location(spark, str(tmp_path))) for _ in range(2))
    first.append({})
    with pytest.raises(FileExistsError):
        second.append({})


def test_failed_upsert_preserves_previous_snapshot(spark, tmp_path, monkeypatch):
    data_dir = tmp_path / "data"
    store_dir = str(tmp_path / "store")

    def run_upsert() -> dict:
        rows = upsert_orders(spark, str(data_dir), store_dir).collect()
        return {
            row.order_id: (row.status, row.version_count, row.last_run_date)
            for row in rows
        }

    write_tables(data_dir, raw_orders=[order("kept"), order("replaced"), order(None)])
    initial_rows = to_multiset(upsert_orders(spark, str(data_dir), store_dir))
    stale = order("kept", status="stale", ingested_at="2023-01-01", run_date=FEBRUARY)
    newer = order(
        "replaced", status="newer", ingested_at="2025-01-01", run_date=FEBRUARY
    )
    write_tables(data_dir, raw_orders=[stale, newer, order(" ", run_date=FEBRUARY)])

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Journal, "append", fail)
        run_upsert()
    assert (
        to_multiset(Store(spark, store_dir).latest().read(CURRENT_ORDERS))
        == initial_rows
    )

    expected = {"kept": ("completed", 2, FEBRUARY), "replaced": ("newer", 2, FEBRUARY)}
    assert run_upsert() == expected
    assert run_upsert() == expected
    assert Store(spark, store_dir).latest().read(KEYLESS_ORDERS).count() == 2


def test_revenue_is_corrected_without_reading_earlier_batches(spark, tmp_path):
    new_order_date = date(2024, 1, 9)
    batches = {
        JANUARY: ([order("moved")], [item("moved", unit_price="0.004"), item("late")]),
        FEBRUARY: (
            [
                order("late"),
                order(
                    "moved", order_date=str(new_order_date), ingested_at="2024-02-01"
                ),
            ],
            [item("moved", unit_price="0.004")],
        ),
        MARCH: (
            [
                order("late", status="cancelled", ingested_at="2024-03-01"),
                order("moved"),
            ],
            [],
        ),
    }
    for month, (orders, items) in batches.items():
        data_dir = write_tables(
            tmp_path / str(month),
            raw_orders=[row | {"run_date": month} for row in orders],
            raw_order_items=[row | {"run_date": month} for row in items],
        )
        history_df = incremental_daily_revenue(spark, data_dir, str(tmp_path / "store"))
    assert sorted(history_df.collect()) == [
        (JANUARY, DAY, 0.0, 1),
        (FEBRUARY, DAY, 10.0, 1),
        (FEBRUARY, new_order_date, 0.01, 1),
        (MARCH, new_order_date, 0.01, 1),
    ]


def test_max_amounts_are_retracted_without_precision_loss(spark, tmp_path):
    max_value = "999999999999.999999"
    cancelled = order(
        "huge", status="cancelled", ingested_at="2024-02-01", run_date=FEBRUARY
    )
    data_dir = write_tables(
        tmp_path / "data",
        raw_orders=[order("huge"), cancelled, order("small")],
        raw_order_items=[
            item("huge", quantity=max_value, unit_price=max_value),
            item("small"),
        ],
    )
    incremental_daily_revenue(spark, data_dir, str(tmp_path / "store"))
    stored_df = Store(spark, str(tmp_path / "store")).latest().read(DAILY_REVENUE)
    assert stored_df.collect() == [(DAY, Decimal(10), 1)]
    assert max(revenue_restatements(spark, data_dir).collect()).revenue_after == 10


def test_partially_processed_month_is_completed_on_next_run(spark, tmp_path):
    for run_date in (DAY, date(2024, 1, 20)):
        orders = [order("1", run_date=run_date)]
        items = [item("1", run_date=run_date)]
        data_dir = write_tables(
            tmp_path / "data", raw_orders=orders, raw_order_items=items
        )
        history_df = incremental_daily_revenue(spark, data_dir, str(tmp_path / "store"))
    assert history_df.collect() == [(JANUARY, DAY, 20.0, 1)]


@pytest.mark.parametrize("step", [1, -1])
def test_late_files_for_processed_date_are_counted_once(spark, tmp_path, step):
    def ingest_and_get_revenue(tables: dict) -> list:
        data_dir = write_tables(tmp_path / "data", **tables)
        return incremental_daily_revenue(
            spark, data_dir, str(tmp_path / "store")
        ).collect()

    first, second = [{"raw_orders": [order("1")]}, {"raw_order_items": [item("1")]}][
        ::step
    ]
    assert ingest_and_get_revenue(first) == []
    assert ingest_and_get_revenue(second) == [(JANUARY, DAY, 10.0, 1)]
    assert ingest_and_get_revenue({"raw_order_items": [item("1")]}) == [
        (JANUARY, DAY, 20.0, 1)
    ]
    assert ingest_and_get_revenue({}) == [(JANUARY, DAY, 20.0, 1)]
    assert len(Store(spark, str(tmp_path / "store")).history()) == 3


def test_second_orders_file_for_processed_date_is_merged(spark, tmp_path):
    for orders in (
        [order("1")],
        [order("1", status="newer", ingested_at="2024-01-02")],
        [],
    ):
        data_dir = write_tables(tmp_path / "data", raw_orders=orders)
        (current_order,) = upsert_orders(
            spark, data_dir, str(tmp_path / "store")
        ).collect()
    assert (current_order.status, current_order.version_count) == ("newer", 2)


def test_small_increments_avoid_full_table_scan_and_rewrite(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_TABLE", 2)
    store = Store(spark, str(tmp_path))
    table = replace(PRICES, indexed_by="product")
    for ids, price in ((range(400_000), 1), (range(5, 7), 2), (range(5, 6), None)):
        products_df = spark.range(ids.start, ids.stop).selectExpr(
            "string(id) AS product"
        )
        with store.increment() as increment:
            updates_df = products_df.withColumn("price", lit(price).cast("int"))
            increment.upsert(table, updates_df, remove_if=isnull("price"))
    (base,), (_, delta), compacted = (
        snapshot.folders["prices"] for snapshot in store.history()
    )
    assert len(compacted) == 2 and compacted[0] == base
    assert store.superseded() == [f"{tmp_path}/{delta}"] and not store.superseded(
        store.history()
    )

    matched_df = store.latest().read(
        table, spark.range(4, 7).selectExpr("string(id) AS product")
    )
    assert dict(matched_df.collect()) == {"4": 1, "6": 2}
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.longMetric("numOutputRows").value() < 400_000 / 8


def test_failed_publish_preserves_previous_revenue(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path / "data", raw_orders=[order("1")], raw_order_items=[item("1")]
    )
    publish_gated_revenue(spark, data_dir, str(tmp_path / "store"))
    write_tables(tmp_path / "data", raw_order_items=[item("1")])
    monkeypatch.setattr(Journal, "append", fail)
    with pytest.raises(ConnectionError):
        publish_gated_revenue(spark, data_dir, str(tmp_path / "store"))
    published_df = (
        Store(spark, str(tmp_path / "store")).latest().read(PUBLISHED_REVENUE)
    )
    assert published_df.collect() == [(DAY, 10.0, 1)]


def test_republishing_removes_stale_partitions(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    write_tables(
        data_dir, raw_orders=[order("1")], raw_order_items=[item("1", note="kept")]
    )
    publish_partitioned_tables(spark, str(data_dir), str(output_dir))
    write_tables(
        data_dir,
        raw_orders=[order("1", order_date="2024-03-01", ingested_at="2024-03-01")],
    )
    manifest_df = publish_partitioned_tables(spark, str(data_dir), str(output_dir))

    assert manifest_df.collect() == [(MARCH, 1, 1, 0, MARCH, MARCH, 10.0)]
    assert {path.name for path in output_dir.glob("order*/order_month=*")} == {
        f"order_month={MARCH}"
    }
    stored_item = spark.read.parquet(str(output_dir / "order_items")).first()
    assert (stored_item.note, stored_item.unit_price) == ("kept", Decimal(10))


def test_alert_log_reflects_latest_run(spark, tmp_path):
    items = [item("1")] * 7 + [item("1", quantity=None)] * 3
    data_dir = write_tables(
        tmp_path / "data", raw_orders=[order("1")], raw_order_items=items
    )

    def run_alerts(threshold: float) -> list:
        log_df = quality_alerts(
            spark, data_dir, str(tmp_path / "log"), {"rejected_items": threshold}
        )
        return log_df.collect()

    assert (
        run_alerts(0.29)
        == run_alerts(0.29)
        == [(DAY, "rejected_items", 3, 10, 0.3, 0.29)]
    )
    assert run_alerts(0.3) == []


def test_orphan_recovery_is_idempotent(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    recover_orphans(
        spark, write_tables(data_dir, raw_order_items=[item("1")]), str(output_dir)
    )
    write_tables(data_dir, raw_orders=[order("1", run_date=MARCH)])
    for _ in range(2):
        recovered_df = recover_orphans(spark, str(data_dir), str(output_dir))
    assert recovered_df.collect() == [(DAY, "I1", "1", 10.0, MARCH, "completed")]
    assert spark.read.parquet(str(output_dir / "remaining_orphans")).isEmpty()
