"""Parallel reader for large CSV files whose quoted fields may contain line breaks.

Spark's built-in reader processes a multiline file in a single task, because a split cannot tell
whether it starts inside quotes. This reader evaluates both initial quote states for each split,
then resolves the actual state in a pass over one row per split. Only lines containing a quote can
change the state, so only those are tracked, without their text. Text is shuffled only for
multiline records.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from daybook.functions.csv_fields import ends_inside_quotes
from daybook.operators.skew import adaptive_join
from daybook.session import checkpoint, scratch_table

_SPLIT_KEYS = ["part", "split"]
_LINE_KEYS = [*_SPLIT_KEYS, "row"]

# Possible initial states of a split or line, by column name. True means inside quotes.
_INITIAL_QUOTE_STATES = {"if_outside": False, "if_inside": True}


def read_records(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """Read the ``text`` of each record, of any length, from a file or a directory of part files.

    ``line_id`` sorts in file order, and ``is_header`` marks each part file's first non-blank line.
    A line with an unterminated quote stays a separate record, so the error can identify it.
    """
    # Row IDs depend on how the files are split, so materialize them before use.
    lines = scratch_table(
        spark.read.text(path, lineSep=line_end).selectExpr(
            "_metadata.file_name AS part",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS row",
            "value AS text",
        ),
        "csv-lines",
    )
    tagged_lines = adaptive_join(
        lines, find_header_and_multiline_rows(lines), _LINE_KEYS, "left"
    )
    sorted_lines = sort_array(collect_list(struct("split", "row", "text")))
    multiline_records = (
        tagged_lines.filter("opener IS NOT NULL")
        .groupBy("part", "opener.split", "opener.row")
        .agg(array_join(sorted_lines["text"], line_end), lit(None))
    )
    single_line_records = tagged_lines.filter("opener IS NULL").select(
        *_LINE_KEYS, "text", "is_header"
    )
    return single_line_records.union(multiline_records).selectExpr(
        "struct(length(part) AS part_length, part, split, row) AS line_id",
        r"if(endswith(text, '\r'), left(text, length(text) - 1), text) AS text",
        "is_header IS NOT NULL AS is_header",
    )


def find_header_and_multiline_rows(lines: DataFrame) -> DataFrame:
    """Find headers and multiline record lines, with each record's start position as ``opener``."""
    text, row = col("text"), col("row")
    splits = lines.groupBy(*_SPLIT_KEYS).agg(
        array(F.min(row) - 1, F.max(row) + 1).alias("edges"),
        F.min(when(text.rlike(r"[^ \t\r]"), row)).alias("row"),
    )
    # Checkpoint the summary (one row per split) so that each use doesn't rescan all lines.
    splits = checkpoint(splits.coalesce(1))
    headers = (
        splits.dropna()
        .groupBy("part")
        .agg(F.min(struct("split", "row")).alias("first"))
    )
    # Add a no-op transition before and after each split to cover lines at its boundaries.
    steps = lines.filter(text.contains('"')).select(
        *_LINE_KEYS,
        ends_inside_quotes(text).alias("if_outside"),
        ends_inside_quotes(concat(lit('"'), text)).alias("if_inside"),
    )
    sentinels = splits.select(
        *_SPLIT_KEYS, explode("edges"), *map(lit, _INITIAL_QUOTE_STATES.values())
    )
    return _find_record_fragments(steps.union(sentinels)).unionByName(
        headers.selectExpr("part", "first.*", "true AS is_header"),
        allowMissingColumns=True,
    )


def _find_record_fragments(steps: DataFrame) -> DataFrame:
    """Map each line of a multiline record to the position of the record's first line.

    If a transition ends inside quotes, its record continues through the next transition's line.
    """
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("row")
    row = col("row")
    opens_quote = {
        state: col(state) & ~col(f"before_{state}") for state in _INITIAL_QUOTE_STATES
    }
    opener_cols = {
        f"opener_{state}": F.max(when(opens_quote[state], struct("split", "row"))).over(
            split_window
        )
        for state in _INITIAL_QUOTE_STATES
    }
    # Spark would infer this filter on one join side only. Applying it to both reuses the shuffle.
    steps = steps.filter("part IS NOT NULL AND split IS NOT NULL")
    composed = _compose_quote_transitions(steps, split_window).withColumns(
        {**opener_cols, "next": lead(row).over(split_window)}
    )
    opener = col("opener")
    is_opener = opener == struct("split", "row")
    return (
        composed.join(
            broadcast(_resolve_split_start_states(composed.filter("next IS NULL"))),
            _SPLIT_KEYS,
        )
        .withColumn(
            "opener", coalesce(_select_by_start_state("opener_"), "earlier_opener")
        )
        .filter(_select_by_start_state("") & ~opener.eqNullSafe(col("never_closed")))
        .withColumn(
            "row", explode(sequence(when(is_opener, row).otherwise(row + 1), "next"))
        )
        .select(*_LINE_KEYS, opener)
    )


def _resolve_split_start_states(last_steps: DataFrame) -> DataFrame:
    """Return each split's initial state and the start of any unterminated record in its file."""
    file_window = Window.partitionBy("part").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_opener = F.max(_select_by_start_state("opener_"))
    ends_inside = last("if_outside").over(full_window)
    return (
        _compose_quote_transitions(last_steps, file_window)
        .withColumn("starts_inside", col("before_if_outside"))
        .select(
            *_SPLIT_KEYS,
            "starts_inside",
            last_opener.over(preceding_window).alias("earlier_opener"),
            when(ends_inside, last_opener.over(full_window)).alias("never_closed"),
        )
    )


def _select_by_start_state(prefix: str) -> Column:
    """Select the column variant that matches the split's initial quote state."""
    return expr(f"if(starts_inside, {prefix}if_inside, {prefix}if_outside)")


def _compose_quote_transitions(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose quote state transitions in order within each window partition.

    In ``steps``, ``if_outside`` and ``if_inside`` indicate whether a transition ends inside quotes,
    given its own initial state. The result gives the state before and after each transition, given
    the partition's initial state. A transition preserves, flips or sets the state, so the outcome
    depends only on the last one to set it and the parity of the flips since.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outside = col("if_outside")
    inside = col("if_inside")
    flipped = col("flipped")
    last_set_state = last(
        when(outside == inside, outside != flipped), ignorenulls=True
    ).over(running_window)
    states_after = {
        state: coalesce(last_set_state, lit(starts_inside)) != flipped
        for state, starts_inside in _INITIAL_QUOTE_STATES.items()
    }
    states_before = {
        f"before_{state}": lag(state, 1, _INITIAL_QUOTE_STATES[state]).over(window)
        for state in _INITIAL_QUOTE_STATES
    }
    flip_count = count_if(outside & ~inside).over(running_window)
    composed = (
        steps.withColumn("flipped", flip_count % 2 == 1)
        .withColumns(states_after)
        .withColumns(states_before)
    )
    return composed.drop("flipped")
