"""Run the daily job for each run date as soon as both of its files have arrived.

The stream carries only file arrival events. Records are then read by a distributed batch job,
so no file has to fit in a single task.
"""

import logging
import posixpath
from collections.abc import Callable
from datetime import date
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    isnotnull,
    lit,
    substring_index,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from daybook.operators.days import collect_dates
from daybook.plans.daily.batch import process_files
from daybook.plans.daily.landing import read_summary_metrics, run_ready_batches
from daybook.session import checkpoint, run_concurrently, new_scratch_path
from daybook.sources.csv_files import (
    ITEMS,
    ORDERS,
    BrokenFileError,
    get_first_batch_error,
)
from daybook.sources.landed import Landing, parse_file_names
from daybook.sources.outputs import FAILURE_SCHEMA, DatedFolder
from daybook.sources.storage import Location
from daybook.sources.store import Increment, Store, StoredTable
from daybook.sources.tables import LANDED_FILES, LANDED_RECORDS
from daybook.streaming.sinks import apply_to_store, await_queries

logger = logging.getLogger(__name__)

ARRIVED_FILES = StoredTable(
    "arrived_files", f"{LANDED_FILES.schema}, kind string, run_date date"
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def register_file_arrivals(increment: Increment, files_df: DataFrame) -> DataFrame:
    """Record newly arrived files and return both files of each batch that they complete."""
    new_df = increment.append(
        ARRIVED_FILES, parse_file_names(files_df).dropna(subset=["run_date"])
    )
    batch_files_df = increment.read(ARRIVED_FILES, matching=new_df.select("run_date"))
    batch_window = Window.partitionBy("run_date")
    is_pair = F.min("kind").over(batch_window) != F.max("kind").over(batch_window)
    return (
        batch_files_df.withColumn("is_pair", is_pair).filter("is_pair").drop("is_pair")
    )


def watch_landed_files(
    files_df: DataFrame,
    read_records: Callable[[SparkSession], DataFrame],
    state_dir: str,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Process a stream of landed files, each listed only after all its records are stored.

    A batch reprocessed after a restart overwrites its own outputs. An invalid file pair is
    recorded in ``output_dir`` and doesn't stop the stream.
    """

    def process_micro_batch(increment: Increment, new_files_df: DataFrame) -> None:
        pairs_df = checkpoint(register_file_arrivals(increment, new_files_df))
        # Only two IDs per run date. Unlike a join, a filter on them is pushed down to the scan.
        if file_ids := [row.file_id for row in pairs_df.select("file_id").collect()]:
            records_df = read_records(increment.spark).filter(
                col("file_id").isin(file_ids)
            )
            run_ready_batches(
                Landing(pairs_df, records_df), DatedFolder(increment.spark, output_dir)
            )

    return apply_to_store(files_df, state_dir, process_micro_batch, trigger_interval)


def watch_input_folder(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Like ``watch_landed_files``, but for a directory that complete CSV files are moved into."""

    def process_micro_batch(increment: Increment, _: DataFrame) -> None:
        # An empty file triggers a micro-batch but produces no row, so list the directory instead.
        session, write_lock = increment.spark, Lock()
        file_names = [(name,) for name in Location(session, input_dir).names()]
        new_files_df = session.createDataFrame(file_names, "file_name string").join(
            increment.read(ARRIVED_FILES), "file_name", "left_anti"
        )
        run = partial(
            _process_file_pair, input_dir, DatedFolder(session, output_dir), write_lock
        )
        ready_dates = collect_dates(register_file_arrivals(increment, new_files_df))
        run_concurrently(session, *[partial(run, run_date) for run_date in ready_dates])

    # The content column is never selected, so this source lists files without reading them.
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(input_dir)
    )
    names_df = files_df.select(substring_index("path", "/", -1).alias("file_name"))
    return apply_to_store(names_df, state_dir, process_micro_batch, trigger_interval)


def get_batch_states(spark: SparkSession, state_dir: str, output_dir: str) -> DataFrame:
    """Return each run date's state (waiting, an error or succeeded), blocking file and metrics."""
    folder = DatedFolder(spark, output_dir)
    missing_kind = get(array_except(lit([ORDERS, ITEMS]), collect_set("kind")), 0)
    missing_file = concat(
        missing_kind, lit("_"), col("run_date").cast("string"), lit(".csv")
    )
    files_df = Store(spark, state_dir).latest().read(ARRIVED_FILES)
    metrics_df = read_summary_metrics(folder)
    state = coalesce(when(isnotnull("awaited"), "waiting"), "state", lit("succeeded"))
    return (
        files_df.groupBy("run_date")
        .agg(missing_file.alias("awaited"))
        .join(folder.failures(), "run_date", "left")
        .join(metrics_df, "run_date", "left")
        .withColumns(
            {"state": state, "blocking_file": coalesce("awaited", "failed_file")}
        )
        .select("run_date", "state", "blocking_file", *metrics_df.columns[1:])
    )


def stream_landed_batches(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Process newly completed batches into ``state_dir/output`` and return the stored revenue."""
    state_dir = state_dir or new_scratch_path(spark, "arriving-batches")
    output_dir = f"{state_dir}/output"
    read_records = partial(LANDED_RECORDS.read, data_dir=data_dir)
    files_df = LANDED_FILES.stream(spark, data_dir)
    await_queries(watch_landed_files(files_df, read_records, state_dir, output_dir))
    return DatedFolder(spark, output_dir).revenue()


def _process_file_pair(
    input_dir: str, folder: DatedFolder, writing: Lock, run_date: date
) -> None:
    """Process one file pair. Reads run concurrently, but ``folder`` allows only one writer."""
    try:
        with process_files(folder.spark, run_date, input_dir) as outputs, writing:
            folder.write(outputs, [run_date])
    except BrokenFileError as exc:
        error = get_first_batch_error(folder.spark, input_dir, run_date, exc)
        logger.warning("The batch of %s is not loaded: %s", run_date, error)
        failure = [(run_date, error.fault, posixpath.basename(error.path))]
        with writing:
            folder.write_failures(
                folder.spark.createDataFrame(failure, FAILURE_SCHEMA), [run_date]
            )
