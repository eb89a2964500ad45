"""Process a queue of requests to run the daily job on the landed files.

Each batch is computed once, regardless of how often it is requested. Each output folder is
written once, with its last successful run.
"""

import hashlib
import re
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, last, lit, max_by, when

from daybook.functions.parsing import parse_plain_date
from daybook.operators.days import broadcast_days
from daybook.plans.daily.landing import process_landed
from daybook.session import cached, checkpoint, run_concurrently, new_scratch_path
from daybook.sources.csv_files import MISSING_FILE
from daybook.sources.landed import READY, Landing
from daybook.sources.outputs import RunFolder
from daybook.sources.tables import RUN_REQUESTS

DEFAULT_OUTPUT = "output"
SUCCEEDED = "succeeded"
BAD_RUN_DATE = "bad_run_date"


def folder_name(label: str) -> str:
    """Return a safe folder name for a requested output label.

    The label is untrusted input, so anything but a lowercase slug is replaced by its hash. This
    prevents path traversal and collisions on case-insensitive file systems.
    """
    if re.fullmatch(r"[a-z0-9][a-z0-9_-]{0,62}", label):
        return label
    return hashlib.sha256(label.encode()).hexdigest()


def evaluate_requests(requests: DataFrame, batches: DataFrame) -> DataFrame:
    """Return each request's outcome and the run date in its output folder after that request."""
    parsed = requests.select(
        "request_id",
        coalesce("output_dir", lit(DEFAULT_OUTPUT)).alias("output_dir"),
        parse_plain_date(col("run_date")).alias("run_date"),
    )
    is_ready = col("state") == READY
    outcome = (
        when(col("run_date").isNull(), BAD_RUN_DATE)
        .when(is_ready, SUCCEEDED)
        .otherwise(coalesce("state", lit(MISSING_FILE)))
    )
    # There is one request per job invocation, so this window doesn't grow with the data volume.
    running_window = (
        Window.partitionBy("output_dir")
        .orderBy("request_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last_success_date = last(when(is_ready, col("run_date")), ignorenulls=True).over(
        running_window
    )
    return parsed.join(broadcast_days(batches), "run_date", "left").select(
        "request_id",
        "output_dir",
        outcome.alias("outcome"),
        last_success_date.alias("held_run_date"),
    )


def process_requests(
    requests: DataFrame, landing: Landing, output_root: str
) -> DataFrame:
    """Write the last successful run of each requested folder under ``output_root``.

    Returns each request with its outcome and its folder's metrics immediately after that request.
    """
    spark = requests.sparkSession
    evaluated = checkpoint(evaluate_requests(requests, landing.check_batches()))
    successes = evaluated.filter(col("outcome") == SUCCEEDED).withColumnRenamed(
        "held_run_date", "run_date"
    )
    last_runs = successes.groupBy("output_dir").agg(max_by("run_date", "request_id"))
    with (
        process_landed(landing, successes.select("run_date").distinct()) as outputs,
        cached(outputs.rejected_items),
    ):
        outputs = replace(outputs, figures=checkpoint(outputs.figures))
        write_tasks = [
            partial(
                RunFolder(spark, f"{output_root}/{folder_name(label)}").write,
                outputs.of(run_date),
            )
            for label, run_date in last_runs.collect()
        ]
        run_concurrently(spark, *write_tasks)
    run_metrics = outputs.figures.select(
        col("run_date").alias("held_run_date"),
        col("total_revenue").cast("double").alias("held_revenue"),
        (col("rejected_orders") + col("rejected_items")).alias("held_rejects"),
    )
    return evaluated.join(broadcast_days(run_metrics), "held_run_date", "left").select(
        *evaluated.columns, "held_revenue", "held_rejects"
    )


def replay_run_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay stored requests in order. Invalid requests write nothing and don't block others."""
    return process_requests(
        RUN_REQUESTS.read(spark, data_dir),
        Landing.read(spark, data_dir),
        output_dir or new_scratch_path(spark, "requests"),
    )
