"""Incrementally load new deliveries into a store.

A delivery is the set of rows for one run date in one file of an input table. Files may arrive out
of order and arbitrarily late, but must not be renamed. Once a file contains a run date, its rows
for that date must not change.
"""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from daybook.operators.days import collect_dates, month_start
from daybook.operators.skew import adaptive_join
from daybook.session import run_concurrently, new_scratch_path
from daybook.sources.formats import PARQUET
from daybook.sources.store import Snapshot, Store, StoredTable

APPLIED_DELIVERIES = StoredTable(
    "applied_deliveries", "source_table string, file_name string, run_date date"
)
_DELIVERY_KEYS = ["source_table", "file_name", "run_date"]


def load_month(snapshot: Snapshot) -> date:
    """Return the latest month for which a delivery has been applied to the snapshot."""
    return date.fromisoformat(snapshot.notes.get("load_month", str(date.min)))


def apply_new_deliveries(
    store: Store, apply_changes: Callable[..., None], inputs: Mapping[str, DataFrame]
) -> None:
    """Call ``apply_changes(increment, *rows)`` for the unprocessed deliveries of the named inputs.

    Each input is a projection of a table's files. New deliveries are grouped into one increment per
    calendar month. Each delivery is recorded together with its changes, so reruns are idempotent.
    """
    snapshot = store.latest()
    staging_tasks = [
        partial(_stage_new_rows, snapshot, name, rows) for name, rows in inputs.items()
    ]
    staged = run_concurrently(snapshot.spark, *staging_tasks)
    deliveries = reduce(
        DataFrame.union, [rows.select(*_DELIVERY_KEYS, "month") for rows in staged]
    )
    for month in collect_dates(deliveries, "month"):
        month_deliveries, *month_inputs = (
            rows.filter(col("month") == month).drop("month")
            for rows in (deliveries, *staged)
        )
        with store.increment() as increment:
            run_concurrently(
                snapshot.spark,
                partial(apply_changes, increment, *month_inputs),
                partial(
                    increment.append, APPLIED_DELIVERIES, month_deliveries.distinct()
                ),
            )
            increment.notes["load_month"] = str(max(month, load_month(increment)))


def _stage_new_rows(stored: Snapshot, name: str, rows: DataFrame) -> DataFrame:
    """Stage new rows by month so cleaning runs once, not per increment, for any input layout."""
    file_name = rows.metadataColumn("_metadata")["file_name"]
    rows = rows.withColumns({"source_table": lit(name), "file_name": file_name})
    if stored.folders:
        rows = adaptive_join(
            rows, stored.read(APPLIED_DELIVERIES), _DELIVERY_KEYS, "left_anti"
        )
    path = new_scratch_path(stored.spark, "increments")
    return PARQUET.replace(
        rows.withColumn("month", month_start("run_date")), path, ["month"]
    )
