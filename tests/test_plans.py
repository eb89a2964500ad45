"""Test the physical plan properties that the jobs rely on at scale."""

import re
from types import SimpleNamespace

import pytest

from daybook.plans.book import Book
from daybook.plans.daily.batch import process_batches
from daybook.session import new_scratch_path, get_shared_folder
from tests.jobs import JOBS


@pytest.fixture
def explain(spark, messy_dir, configure, capsys):
    configure("spark.sql.adaptive.enabled", False)

    def get_plan(job_name: str, mode: str = "simple") -> str:
        JOBS[job_name](spark, messy_dir).explain(mode)
        return capsys.readouterr().out

    return get_plan


def test_daily_revenue_prunes_columns_and_shuffles_each_table_once(explain):
    plan = explain("daily_revenue", "formatted")
    scanned_columns = [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"struct<(.*)>", plan)
    ]
    assert {"order_id", "quantity", "unit_price"} in scanned_columns
    assert len(scanned_columns) == 2 and not any(
        "note" in columns for columns in scanned_columns
    )
    assert plan.count("hashpartitioning(order_id") == 2
    assert "partial_min" in plan and "partial_sum" in plan
    assert not re.search("Broadcast|Python|Window", plan)


@pytest.mark.parametrize("name", ["top_products_daily", "reject_review_sample"])
def test_window_group_limit_is_applied_before_shuffle(explain, name):
    assert re.search(r"WindowGroupLimit .* Partial", explain(name))


@pytest.mark.parametrize(
    "name", ["revenue_lines", "rejection_ledger", "price_outliers"]
)
def test_codegen_methods_stay_under_jit_size_limit(explain, name):
    """The JVM interprets methods larger than 8,000 bytes instead of JIT-compiling them."""
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(name, "codegen"))
    assert max(map(int, method_sizes)) < 8_000


def test_only_rejected_items_are_fully_cleaned(spark, messy_dir, configure, capsys):
    configure("spark.sql.adaptive.enabled", False)
    with process_batches(Book.read(spark, messy_dir, per_run_date=True)) as outputs:
        outputs.rejected_items.explain()
        post_join_plan = capsys.readouterr().out.partition("BroadcastHashJoin")[0]
        outputs.rejected_items.explain("codegen")
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8_000
    assert "RLIKE(ingested_at" in post_join_plan


@pytest.mark.parametrize(
    ("name", "scans"),
    [("duplicate_count", 1), ("orphan_causes", 2), ("arrival_lag", 2)],
)
def test_no_redundant_table_scans(explain, name, scans):
    assert explain(name).count("FileScan") == scans


def test_micro_batch_scans_only_new_files(
    spark, messy_dir, tmp_path, monkeypatch, capsys
):
    def explain_micro_batch(landing, _):
        landing.split_records().explain("formatted")

    monkeypatch.setattr(
        "daybook.streaming.arriving_batches.run_ready_batches", explain_micro_batch
    )
    JOBS["stream_landed_batches"](spark, messy_dir, str(tmp_path))
    assert re.search(r"PushedFilters: .*In\(file_id", capsys.readouterr().out)


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first = new_scratch_path(spark, "test")
    second = new_scratch_path(spark, "test")
    assert first != second and first.startswith(get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
