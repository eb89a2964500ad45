"""End-to-end tests for the daily job: outputs, failures, reruns and restarts."""

import csv
import json
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest

from daybook import jobs
from daybook.__main__ import main
from daybook.plans.book import Book
from daybook.plans.daily.backfill import (
    backfill,
    backfill_batches,
    quality_report,
    reprocess,
    rerun_dates,
)
from daybook.plans.daily.batch import process_batches, run_daily_job
from daybook.plans.daily.landing import run_landed_batches
from daybook.plans.daily.requests import folder_name, replay_run_requests
from daybook.plans.daily.steps import report_json_sink
from daybook.sources.outputs import DatedFolder, RunFolder
from tests.comparing import to_multiset
from tests.shop import DAY, ITEM_HEADER, ORDER_HEADER, item, landed, order, write_tables

NEXT_DAY = date(2024, 1, 2)

# Synthetic batch with one data quality issue of each type.
ORDERS = f"""{ORDER_HEADER.upper()}, Gift.Note
A,ann,2024-01-01,pending,2024-01-01T08:00:00Z
A,ann,2024-01-01, Completed ,2024-01-01T09:00:00Z
B,bob,2024-01-01,completed,not a time
C,cy,2024-01-03,completed,2024-01-01T09:00:00Z
D,di,2024-01-01,cancelled,2024-01-01T09:00:00Z
,ed,2024-01-01,completed,2024-01-01T09:00:00Z
F,N/A,2024-01-01,completed,2024-01-01T16:00:00+07:00,"say ""hi"", twice"
G,gus,2024-13-01,completed,2024-01-01T09:00:00Z
H,hal,2024-01-01,,2024-01-01T09:00:00Z
"""
ITEMS = """order_id,quantity,unit_price,ingested_at,amount
A,3,4.25
A,0,99
B,1.5,8
C,2,12000000
D,1,7
B,some,8
B,1,-8
F,1,6
"""


def write_input_files(
    input_dir: Path, orders: str | None = ORDERS, items: str | None = ITEMS
) -> str:
    input_dir.mkdir()
    for table_name, content in (("orders", orders), ("order_items", items)):
        if content is not None:
            (input_dir / f"{table_name}_2024-01-01.csv").write_text(content)
    return str(input_dir)


def read_output_text(output_dir: Path) -> str:
    return "".join(part.read_text() for part in sorted(output_dir.glob("part-*")))


def read_output_records(output_dir: Path) -> list[dict]:
    part_files = sorted(output_dir.rglob("part-*"))
    return [
        row
        for part in part_files
        for row in csv.DictReader(part.read_text().splitlines(True))
    ]


def list_part_files(output_dir: Path) -> set[Path]:
    return set(output_dir.rglob("part-*"))


def fail(*_, **__):
    raise ConnectionError("stopped by the test")


def test_daily_job_writes_all_four_outputs(spark, tmp_path):
    output_dir = tmp_path / "output"
    run_daily_job(
        spark, "2024-01-01", write_input_files(tmp_path / "data"), str(output_dir)
    )

    assert read_output_text(output_dir / "daily_revenue.csv").splitlines() == [
        "order_date,total_revenue,orders_count",
        "2024-01-01,24.75,2",
        "2024-01-03,24000000.00,1",
    ]
    rejected_orders = {
        row["order_id"]: row
        for row in read_output_records(output_dir / "rejected_orders.csv")
    }
    assert rejected_orders.keys() == {"", "F", "G", "H"}
    assert rejected_orders["F"] == {
        "order_id": "F",
        "customer_id": "",
        "order_date": "2024-01-01",
        "status": "completed",
        "ingested_at": "2024-01-01T09:00:00.000000Z",
        "gift.note": 'say "hi", twice',
        "rejection_reason": "null_customer_id",
    }
    assert len(read_output_records(output_dir / "rejected_items.csv")) == 3

    report = json.loads(read_output_text(output_dir / "quality_report.json"))
    start, end = (
        datetime.strptime(
            report.pop(f"pipeline_{boundary}_time"), "%Y-%m-%dT%H:%M:%S.%fZ"
        )
        for boundary in ("start", "end")
    )
    assert start < end
    assert report == {
        "run_date": "2024-01-01",
        "input": {"orders": 9, "order_items": 8},
        "duplicates": {"orders": 1, "order_items": 0},
        "rejected": {"orders": 4, "order_items": 3},
        "orphan_items": 1,
        "valid": {"orders": 4, "order_items": 5},
        "rejection_reasons": {
            "orders": {
                f"null_{field}": 1
                for field in ("order_id", "customer_id", "order_date", "status")
            },
            "order_items": {
                "null_quantity": 1,
                "invalid_unit_price": 1,
                "orphan_item": 1,
            },
        },
        "output": {
            "daily_revenue_rows": 2,
            "total_revenue": 24000024.75,
            "total_orders_count": 3,
        },
    }


def test_daily_revenue_excludes_duplicates_and_rejected_rows(spark, tmp_path):
    # Synthetic batch that violates each of the seven rules once and has one duplicate order.
    orders = """order_id,customer_id,order_date,status,ingested_at
        1,a,2024-01-01,completed,2024-01-01T10:00:00Z
        1,a,2024-01-01,completed,2024-01-01T11:00:00Z
        2,b,2024-01-01,completed
        3,c,2024-01-01,pending
        4,d,2024-01-01,completed
        5,,2024-01-01,completed
        6,f,,completed
        7,g,2024-01-01,
        ,h,2024-01-01,completed
        9,i,2024-01-02,completed
        10,j,2024-01-01,cancelled"""
    lines = "1,2,10 1,1,20 2,3,10 2,1,-5 3,2,15 4,1,30 9,2,25 99,1,99 2,,10 10,3,12 4,0,5".split()
    items = "\n".join(["order_id,quantity,unit_price,ingested_at", *lines])
    data_dir = write_input_files(tmp_path / "data", orders, items)
    folder = run_daily_job(spark, "2024-01-01", data_dir, str(tmp_path / "output"))

    assert folder.revenue().collect() == [(DAY, 100, 3), (NEXT_DAY, 50, 1)]
    report = folder.report().first()
    assert (report.input, report.duplicates, report.rejected) == (
        (11, 11),
        (1, 0),
        (4, 3),
    )
    assert (report.valid, report.output) == ((6, 8), (2, 150, 4))
    assert [list(counts.values()) for counts in report.rejection_reasons] == [
        [1] * 4,
        [1] * 3,
    ]


def test_rerun_on_empty_input_clears_stale_output(spark, tmp_path, monkeypatch):
    output_dir = tmp_path / "output"
    empty_input_dir = write_input_files(tmp_path / "empty", ORDER_HEADER, ITEM_HEADER)
    folder = run_daily_job(
        spark, "2024-01-01", write_input_files(tmp_path / "data"), str(output_dir)
    )

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(RunFolder, "write_revenue", fail)
        run_daily_job(spark, "2024-01-01", empty_input_dir, str(output_dir))
    assert folder.report().isEmpty()

    run_daily_job(spark, "2024-01-01", empty_input_dir, str(output_dir))
    assert (
        read_output_text(output_dir / "daily_revenue.csv")
        == "order_date,total_revenue,orders_count\n"
    )
    assert (
        read_output_text(output_dir / "rejected_orders.csv")
        == f"{ORDER_HEADER},rejection_reason\n"
    )
    assert (
        read_output_text(output_dir / "rejected_items.csv")
        == f"{ITEM_HEADER},rejection_reason\n"
    )
    report = folder.report().first()
    assert report.output == (0, 0, 0) and report.rejection_reasons == ({}, {})


@pytest.mark.parametrize(
    ("run_date", "files", "error", "message"),
    [
        ("2024-1-1", {}, ValueError, "YYYY-MM-DD"),
        ("20240101", {}, ValueError, "YYYY-MM-DD"),
        ("2024-02-30", {}, ValueError, "2024-02-30"),
        (None, {}, ValueError, "None"),
        (
            "2024-01-01",
            {"items": None},
            FileNotFoundError,
            "order_items_2024-01-01.csv",
        ),
        (
            "2024-01-01",
            {"orders": "order_id,status"},
            ValueError,
            "customer_id, ingested_at",
        ),
        (
            "2024-01-01",
            {"items": ITEMS + "A,1,1,,,6\n"},
            ValueError,
            "malformed record: A,1,1,,,6",
        ),
    ],
)
def test_invalid_input_fails_before_writing_output(
    spark, tmp_path, run_date, files, error, message
):
    with pytest.raises(error, match=message):
        run_daily_job(
            spark,
            run_date,
            write_input_files(tmp_path / "data", **files),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_cli_prints_quality_report(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("daybook.__main__.build_session", lambda: spark)
    dir_args = [
        "--input-dir",
        write_input_files(tmp_path / "data"),
        "--output-dir",
        str(tmp_path / "out"),
    ]
    main(["--run-date", "2024-01-01", *dir_args])
    assert json.loads(capsys.readouterr().out)["valid"] == {
        "orders": 4,
        "order_items": 5,
    }
    with pytest.raises(SystemExit):
        main(["--run-date", "yesterday", *dir_args])


def test_cli_runs_job_by_name(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(jobs, "build_session", lambda: spark)
    data_dir = write_tables(tmp_path / "data", raw_orders=[order("1"), order(None)])
    dir_args = [f"--{name}-dir={tmp_path / name}" for name in ("output", "result")]
    jobs.main(["validate_orders", "--data-dir", data_dir, *dir_args])
    assert spark.read.parquet(str(tmp_path / "output" / "rejected_orders")).count() == 1
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2
    with pytest.raises(SystemExit):
        jobs.main(["--help"])
    assert "stream_daily_revenue" in capsys.readouterr().out


def test_report_json_sink_uses_given_run_date(spark, empty_dir, tmp_path):
    report_json_sink(spark, empty_dir, str(tmp_path), run_date=str(DAY))
    assert RunFolder(spark, str(tmp_path)).report().first().run_date == DAY


def test_rerun_overwrites_only_requested_date_partition(spark, tmp_path):
    def make_batch(run_date: date, price: str) -> dict:
        items = [
            item("1", run_date=run_date),
            item("1", run_date=run_date, unit_price=price),
        ]
        return {"raw_orders": [order("1", run_date=run_date)], "raw_order_items": items}

    output_dir = tmp_path / "output"
    write_tables(tmp_path / "first", **make_batch(DAY, "free"))
    data_dir = write_tables(tmp_path / "first", **make_batch(NEXT_DAY, "free"))
    backfill_batches(spark, data_dir, str(output_dir))
    next_day_files = {
        file
        for file in list_part_files(output_dir)
        if str(NEXT_DAY) in file.parent.name
    }

    corrected_book = Book.read(
        spark, write_tables(tmp_path / "corrected", **make_batch(DAY, "5"))
    )
    folder = DatedFolder(spark, str(output_dir))
    rerun_dates(corrected_book, folder, [DAY])

    assert to_multiset(folder.revenue()).keys() == {
        (DAY, DAY, 15.0, 1),
        (NEXT_DAY, DAY, 10.0, 1),
    }
    assert (
        read_output_records(output_dir / "rejected_items.csv" / f"run_date={DAY}") == []
    )
    assert len(next_day_files) == 3 and next_day_files <= list_part_files(output_dir)


def test_backfill_resumes_after_failure(spark, tmp_path, monkeypatch):
    for run_date in (DAY, NEXT_DAY):
        orders = [order("1", run_date=run_date)]
        items = [item("1", run_date=run_date)]
        data_dir = write_tables(
            tmp_path / "data", raw_orders=orders, raw_order_items=items
        )
    output_dir = tmp_path / "output"
    write_reports = DatedFolder.write_reports

    def fail_on_second_step(folder, metrics, started_at, run_dates):
        (fail if NEXT_DAY in run_dates else write_reports)(
            folder, metrics, started_at, run_dates
        )

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DatedFolder, "write_reports", fail_on_second_step)
        backfill(
            Book.read(spark, data_dir),
            DatedFolder(spark, str(output_dir)),
            step_bytes=1,
        )
    assert DatedFolder(spark, str(output_dir)).finished_dates() == {DAY}
    completed_files = {
        file for file in list_part_files(output_dir) if str(DAY) in file.parent.name
    }

    revenue_df = backfill_batches(spark, data_dir, str(output_dir))
    assert to_multiset(revenue_df) == {
        (DAY, DAY, 10.0, 1): 1,
        (NEXT_DAY, DAY, 10.0, 1): 1,
    }
    assert len(completed_files) == 2 and completed_files <= list_part_files(output_dir)


def test_quality_report_is_overwritten_and_omits_zero_count_reasons(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for _ in range(2):
        quality_report(
            spark, write_tables(data_dir, raw_order_items=[item("1")]), str(output_dir)
        )
    report = json.loads(
        read_output_text(output_dir / "quality_report.json" / f"run_date={DAY}")
    )
    assert report["rejection_reasons"] == {
        "orders": {},
        "order_items": {"orphan_item": 2},
    }


def test_invalid_landed_batch_does_not_block_other_batches(spark, tmp_path):
    files = {
        "orders_2024-01-01.csv": [f"{ORDER_HEADER},Note,quantity", '1,,,,," a,b ",NA'],
        "order_items_2024-01-01.csv": [ITEM_HEADER],
        "orders_2024-01-02.csv": [ORDER_HEADER, "1,,2024-01-01,open,"],
        "order_items_2024-01-02.csv": ["order_id"],
    }
    output_dir = tmp_path / "output"
    reports_df = run_landed_batches(
        spark, write_tables(tmp_path, **landed(files)), str(output_dir)
    )

    assert [row.run_date for row in reports_df.collect()] == [DAY]
    (rejected_order,) = read_output_records(output_dir / "rejected_orders.csv")
    assert ",".join(rejected_order) == f"{ORDER_HEADER},note,quantity,rejection_reason"
    assert (rejected_order["note"], rejected_order["quantity"]) == ("a,b", "")
    assert DatedFolder(spark, str(output_dir)).failures().collect() == [
        (NEXT_DAY, "missing_columns", "order_items_2024-01-02.csv")
    ]


def test_landed_batch_that_fails_on_rerun_returns_no_report(spark, tmp_path):
    def run_and_count_reports(dir_name: str, item_header: str) -> int:
        files = {
            f"orders_{DAY}.csv": [ORDER_HEADER],
            f"order_items_{DAY}.csv": [item_header],
        }
        data_dir = write_tables(tmp_path / dir_name, **landed(files))
        return run_landed_batches(spark, data_dir, str(tmp_path / "output")).count()

    assert (
        run_and_count_reports("sound", ITEM_HEADER),
        run_and_count_reports("broken", "order_id"),
    ) == (1, 0)


def test_backfill_reruns_only_changed_or_requested_dates(spark, tmp_path, monkeypatch):
    def write_archive(dir_name: str, price: str) -> str:
        items = [item("1", unit_price=price), item("1", run_date=NEXT_DAY)]
        return write_tables(
            tmp_path / dir_name, raw_orders=orders, raw_order_items=items
        )

    orders = [order("1"), order("1", run_date=NEXT_DAY)]
    output_dir = tmp_path / "output"
    backfill_batches(spark, write_archive("first", "free"), str(output_dir))
    data_dir = write_archive("corrected", "5")
    changes_df = reprocess(
        Book.read(spark, data_dir), DatedFolder(spark, str(output_dir))
    )
    assert sorted(changes_df.collect()) == [
        (DAY, "rerun", 0, 0, 1, 5, 0, 0),
        (NEXT_DAY, "kept", 10, 0, 0, 10, 0, 0),
    ]

    files_before = list_part_files(output_dir)
    monkeypatch.setattr(jobs, "build_session", lambda: spark)
    options = [f"--output-dir={output_dir}", f"--rerun={NEXT_DAY}", "--step-bytes=1"]
    jobs.main(["backfill_batches", "--data-dir", data_dir, *options])
    assert {
        file.parent.name for file in files_before ^ list_part_files(output_dir)
    } == {f"run_date={NEXT_DAY}"}


def test_replay_keeps_last_successful_run_per_output_dir(spark, messy_dir, tmp_path):
    root = tmp_path / "root"
    requests = (
        replay_run_requests(spark, messy_dir, str(root)).orderBy("request_id").collect()
    )
    latest_by_dir = {row.output_dir: row for row in requests if row.held_run_date}

    assert latest_by_dir.keys() == {"output", "../Up", ""}
    assert list(tmp_path.iterdir()) == [root]
    assert {folder.name for folder in root.iterdir()} == set(
        map(folder_name, latest_by_dir)
    )
    for requested_dir, latest in latest_by_dir.items():
        folder = root / folder_name(requested_dir)
        report = RunFolder(spark, str(folder)).report().first()
        rejected_count = sum(
            len(read_output_records(path)) for path in folder.glob("rejected_*.csv")
        )
        revenue_rows = read_output_records(folder / "daily_revenue.csv")
        assert (report.run_date, rejected_count) == (
            latest.held_run_date,
            latest.held_rejects,
        )
        assert sum(
            float(row["total_revenue"]) for row in revenue_rows
        ) == pytest.approx(latest.held_revenue)


def test_rejected_items_lookup_uses_only_orphan_keys(spark, messy_dir):
    book = Book.read(spark, messy_dir, per_run_date=True)
    expected_df = book.tagged_items.dropna(subset="rejection_reason")
    orphan_keys_df = expected_df.filter("rejection_reason = 'orphan_item'").select(
        book.keys
    )
    with (
        mock.patch.object(
            book, "rejected_items", wraps=book.rejected_items
        ) as rejected_items_spy,
        process_batches(book) as outputs,
    ):
        assert set(rejected_items_spy.call_args.args[0].collect()) == set(
            orphan_keys_df.collect()
        )
        assert to_multiset(outputs.rejected_items.toArrow()) == to_multiset(
            expected_df.toArrow()
        )
