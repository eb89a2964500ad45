"""Tests that streaming matches batch results regardless of micro-batch boundaries or restarts."""

import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from daybook.sources.journal import Journal
from daybook.sources.outputs import DatedFolder
from daybook.sources.store import Store
from daybook.sources.tables import RAW_ITEMS, RAW_ORDERS
from daybook.streaming.arriving_batches import (
    get_batch_states,
    watch_input_folder,
    stream_landed_batches,
)
from daybook.streaming.latest_orders import stream_latest_orders, track_latest_orders
from daybook.streaming.sinks import append_to_files, await_queries
from daybook.streaming.stalled_orders import stream_stalled_orders
from daybook.streaming.unmatched_items import stream_unmatched_items
from tests.comparing import assert_same_rows, run_sql
from tests.jobs import JOBS, STATEMENTS
from tests.shop import (
    DAY,
    ITEM_HEADER,
    ORDER_HEADER,
    item,
    landed,
    generate_dirty_tables,
    order,
    write_tables,
)

STORE_STREAMS = [
    "stream_latest_orders",
    "stream_daily_revenue",
    "stream_unmatched_items",
    "stream_quality_windows",
    "stream_stalled_orders",
]


def generate_micro_batches(count: int) -> list[dict]:
    tables = {
        name: generate_dirty_tables()[name]
        for name in ("raw_orders", "raw_order_items")
    }
    for rows in tables.values():
        random.Random(0).shuffle(rows)
    return [
        {name: rows[start::count] for name, rows in tables.items()}
        for start in range(count)
    ]


@pytest.mark.parametrize("name", STORE_STREAMS)
def test_exactly_once_with_failures_before_and_after_commit(
    spark, tmp_path, monkeypatch, name
):
    data_dir = tmp_path / "data"
    state_dir = str(tmp_path / "state")
    real_append = Journal.append

    def fail_before_commit(*_):
        raise ConnectionError("stopped by the test")

    def fail_after_commit(*args):
        real_append(*args)
        fail_before_commit()

    for batch, fault in zip(
        generate_micro_batches(3), (fail_after_commit, fail_before_commit, None)
    ):
        write_tables(data_dir, **batch)
        if fault:
            with monkeypatch.context() as patch:
                patch.setattr(Journal, "append", fault)
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    JOBS[name](spark, str(data_dir), state_dir)
    assert_same_rows(
        JOBS[name](spark, str(data_dir), state_dir),
        run_sql(STATEMENTS[name], str(data_dir)),
    )


def test_stream_fails_when_store_is_ahead_of_checkpoint(spark, messy_dir, tmp_path):
    with Store(spark, str(tmp_path)).increment() as increment:
        increment.notes["batch_id"] = 7
    queries = track_latest_orders(
        RAW_ORDERS.stream(spark, messy_dir), str(tmp_path), "1 second"
    )
    with pytest.raises(StreamingQueryException, match="don't belong together"):
        await_queries(*reversed(queries))
    assert not any(query.isActive for query in queries)


def test_each_item_is_routed_once_across_restarts(spark, tmp_path):
    name = "stream_item_quarantine"
    data_dir = tmp_path / "data"
    state_dir = tmp_path / "state"
    for batch in [*generate_micro_batches(2), {}]:
        routed_df = JOBS[name](spark, write_tables(data_dir, **batch), str(state_dir))
    assert_same_rows(routed_df, run_sql(name, str(data_dir)))
    assert (
        "rejection_reason"
        not in spark.read.parquet(str(state_dir / "accepted_items")).columns
    )


def test_archive_partitioned_by_run_date_is_streamed_in_micro_batches(
    spark, messy_dir, tmp_path
):
    archive_dir = tmp_path / "archive"
    state_dir = tmp_path / "state"
    items_df = RAW_ITEMS.read(spark, messy_dir)
    items_df.write.partitionBy("run_date").parquet(
        str(archive_dir / "raw_order_items.parquet")
    )
    query = append_to_files(
        RAW_ITEMS.stream(spark, str(archive_dir), max_bytes=1), str(state_dir), "copy"
    )
    await_queries(query)
    assert len(query.recentProgress) == items_df.select("run_date").distinct().count()
    assert_same_rows(spark.read.parquet(str(state_dir / "copy")), items_df)


def test_versions_without_a_key_are_quarantined(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", raw_orders=[order("1"), order(None), order("NA")]
    )
    assert stream_latest_orders(spark, data_dir, str(tmp_path / "state")).count() == 1
    quarantined_df = spark.read.parquet(str(tmp_path / "state" / "keyless_orders"))
    assert [row.rejection_reason for row in quarantined_df.collect()] == [
        "null_order_id"
    ] * 2


def test_late_order_version_matches_items_within_24_hours(spark, tmp_path):
    timestamps = {
        "too early": "2023-12-31T11:59:59.999999Z",
        "earliest": "2023-12-31T12:00:00Z",
        "latest": "2024-01-02T12:00:00Z",
        "too late": "2024-01-02T12:00:00.000001Z",
    }

    def ingest_and_get_unmatched(**tables) -> set[str]:
        data_dir = write_tables(tmp_path / "data", **tables)
        rows = stream_unmatched_items(
            spark, data_dir, str(tmp_path / "state")
        ).collect()
        return {row.item_id for row in rows}

    items = [item("1", item_id=name, ingested_at=ts) for name, ts in timestamps.items()]
    assert ingest_and_get_unmatched(raw_order_items=items) == timestamps.keys()
    assert ingest_and_get_unmatched(raw_orders=[order("1", status=None)]) == {
        "too early",
        "too late",
    }


def test_stalled_order_alerts_update_with_event_time_and_late_versions(spark, tmp_path):
    def ingest_and_get_stalled(
        order_id: str, status: str, ingested_at: str
    ) -> list[str]:
        version = order(order_id, status=status, ingested_at=ingested_at)
        data_dir = write_tables(tmp_path / "data", raw_orders=[version])
        alerts_df = stream_stalled_orders(spark, data_dir, str(tmp_path / "state"))
        return [row.order_id for row in alerts_df.collect()]

    assert ingest_and_get_stalled("1", "pending", "2024-01-10") == []
    assert ingest_and_get_stalled("other", "open", "2024-01-13") == []
    assert ingest_and_get_stalled("other", "open", "2024-01-13T00:00:01Z") == ["1"]
    assert ingest_and_get_stalled("1", "completed", "2024-01-13") == []
    assert ingest_and_get_stalled("1", "pending", "2024-01-09") == ["1"]


def test_batch_waits_for_both_orders_and_items_files(spark, tmp_path):
    state_dir = tmp_path / "state"

    def ingest_and_get_revenue(files: dict) -> list:
        data_dir = write_tables(tmp_path / "data", **landed(files))
        return stream_landed_batches(spark, data_dir, str(state_dir)).collect()

    initial_files = {
        "order_items_2024-01-01.csv": [ITEM_HEADER, "I,1,P,2,3"],
        "orders_2024-01-02.csv": [None],
    }
    late_files = {
        "orders_2024-01-01.csv": [ORDER_HEADER, "1,C,2024-01-01,completed"],
        "order_items_2024-01-02.csv": [ITEM_HEADER],
    }
    assert ingest_and_get_revenue(initial_files) == []
    assert ingest_and_get_revenue(late_files) == [(DAY, DAY, 6.0, 1)]
    assert ingest_and_get_revenue({"notes.txt": ["stray"]}) == [(DAY, DAY, 6.0, 1)]
    assert DatedFolder(spark, str(state_dir / "output")).failures().collect() == [
        (date(2024, 1, 2), "missing_columns", "orders_2024-01-02.csv")
    ]


def test_folder_watcher_processes_complete_file_pairs(spark, configure, tmp_path):
    # With this limit, the stream would fail if it loaded a file's entire contents.
    configure("spark.sql.sources.binaryFile.maxLength", 1)
    input_dir, state_dir, output_dir = (
        tmp_path / name for name in ("inbox", "state", "output")
    )
    input_dir.mkdir()

    def ingest_files(files: dict[str, str]) -> DatedFolder:
        for name, text in files.items():
            (input_dir / name).write_text(text)
        await_queries(
            watch_input_folder(spark, str(input_dir), str(state_dir), str(output_dir))
        )
        return DatedFolder(spark, str(output_dir))

    orders = {
        "orders_2023-12-31.csv": f"{ORDER_HEADER}\n1,2,3,4,5,6\n",
        "orders_2024-01-01.csv": f"{ORDER_HEADER}\n1,C,2024-01-01,completed\n",
    }
    items = {
        name.replace("orders", "order_items"): f"{ITEM_HEADER}\nI,1,P,2,3"
        for name in orders
    }
    assert ingest_files(orders).finished_dates() == set()
    folder = ingest_files(items)
    assert folder.revenue().collect() == [(DAY, DAY, 6.0, 1)]
    assert folder.failures().collect() == [
        (date(2023, 12, 31), "malformed_record", "orders_2023-12-31.csv")
    ]

    ingest_files({"orders_2024-01-02.csv": "", "order_items_2024-01-03.csv": ""})
    ingest_files({"order_items_2024-01-02.csv": "", "notes.txt": ""})
    states = sorted(get_batch_states(spark, str(state_dir), str(output_dir)).collect())
    assert [(row.state, row.blocking_file, row.total_revenue) for row in states] == [
        ("malformed_record", "orders_2023-12-31.csv", None),
        ("succeeded", None, 6.0),
        ("missing_columns", "orders_2024-01-02.csv", None),
        ("waiting", "orders_2024-01-03.csv", None),
    ]
