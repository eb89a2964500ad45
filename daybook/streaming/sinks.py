"""Helpers for starting streaming queries with exactly-once sinks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from daybook.session import cached
from daybook.sources.store import Increment, Store, StoredTable

Change = Callable[[Increment, DataFrame], object]

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(
    writer: DataStreamWriter, state_dir: str, name: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that runs every ``trigger_interval``, or until caught up if it is unset."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{state_dir}/checkpoints/{name}"
    )


def append_to_files(
    df: DataFrame, state_dir: str, name: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append a stream to the Parquet table ``name``. The sink log hides uncommitted files."""
    writer = df.writeStream.format("parquet").option("path", f"{state_dir}/{name}")
    return start(writer, state_dir, name, trigger_interval)


def upsert_to_store(
    aggregated_df: DataFrame,
    state_dir: str,
    table: StoredTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into ``table``, writing only the groups that change."""
    return _commit_micro_batches(
        aggregated_df,
        state_dir,
        lambda increment, batch_df: increment.upsert(table, batch_df),
        trigger_interval,
    )


def apply_to_store(
    df: DataFrame,
    state_dir: str,
    batch_handler: Change,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Cache each micro-batch for reuse and apply ``batch_handler`` to it in one increment."""

    def process_batch(increment: Increment, batch_df: DataFrame) -> None:
        with cached(batch_df):
            batch_handler(increment, batch_df)

    return _commit_micro_batches(df, state_dir, process_batch, trigger_interval)


def apply_both_to_store(
    first_df: DataFrame,
    second_df: DataFrame,
    state_dir: str,
    batch_handler: Callable[[Increment, DataFrame, DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Like ``apply_to_store``, but for two streams that share one checkpoint and one commit."""
    combined_df = first_df.withColumn("_is_first", lit(True)).unionByName(
        second_df.withColumn("_is_first", lit(False)), allowMissingColumns=True
    )

    def process_batch(increment: Increment, batch_df: DataFrame) -> None:
        is_first = col("_is_first")
        first_batch_df = batch_df.filter(is_first).select(first_df.columns)
        batch_handler(
            increment,
            first_batch_df,
            batch_df.filter(~is_first).select(second_df.columns),
        )

    return apply_to_store(combined_df, state_dir, process_batch, trigger_interval)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Store state in RocksDB instead of on the JVM heap for queries started in this context.

    Has no effect if the session already configures a state store provider.
    """
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others too."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def _commit_micro_batches(
    df: DataFrame, state_dir: str, batch_handler: Change, trigger_interval: str | None
) -> StreamingQuery:
    """Commit each micro-batch to the store with its batch ID, so that replays are idempotent."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, state_dir)
        last_batch_id = store.latest().notes.get("batch_id", -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise ValueError(
                f"The checkpoint and the tables in {state_dir} don't belong together"
            )
        if batch_id == last_batch_id:
            # A replayed batch must still be evaluated, or Spark's state store would miss it.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with store.increment() as increment:
            batch_handler(increment, batch_df)
            increment.notes["batch_id"] = batch_id

    writer = df.writeStream.outputMode("update").foreachBatch(commit_batch)
    return start(writer, state_dir, "store", trigger_interval)
