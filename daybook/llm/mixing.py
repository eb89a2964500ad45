"""Mix sources to target weights using Efraimidis-Spirakis weighted sampling.

Each source gets a word budget and is first repeated for as many full epochs as fit. To fill the
remainder, each document is assigned an exponentially distributed sampling key divided by its
quality, and documents are selected in key order until the budget is reached.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    ln,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from daybook.llm.documents import (
    DOCUMENT_KEY_COLUMN,
    join_on_document_key,
    document_key,
    unique_column_name,
    text_or_empty,
)
from daybook.operators.ordered import walk_in_slices
from daybook.operators.skew import adaptive_join
from daybook.session import scratch_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_QUALITY = 0.05


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a corpus mix.

    ``weights`` maps source names to weights; unlisted sources are excluded. A sequence is assigned
    round-robin to the sources in code point order, nulls last. The total of ``budget`` times the
    corpus word count is allocated by weight. Each source is capped at ``max_epochs`` times its own
    word count, and any excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    budget: float = 1.5
    max_epochs: float = 2
    seed: int = 0


def plan_mix(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Compute how many copies of each document to sample. ``docs`` must have a ``source`` column.

    Returns one row per input row: ``doc_id``, its word count (``size``), its source's
    ``source_size`` and ``target``, its sampled word count (``taken``), ``source`` and the number of
    ``copies``. Each source's sampled word count is within half a document of its target. Results
    are deterministic regardless of row order or partitioning.

    ``quality`` is an expression over ``docs`` and defaults to the fraction of words without unusual
    symbols. Documents with null or non-positive quality are sampled last, and ties go to the
    smaller id. Null text has zero words; null sources and ids are treated as regular values.
    Duplicate rows are counted separately. Empty input returns no rows. Other columns are ignored.
    """
    return _sample_copy_counts(docs, config, quality).select(
        f"{DOCUMENT_KEY_COLUMN}.doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "origin.source",
        "copies",
    )


def mix_corpus(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Build the corpus planned by ``plan_mix``: one row per copy, numbered from 1 in ``epoch``.

    Copies are split evenly across duplicate rows, rounding up. Other columns are passed through;
    an existing ``epoch`` is overwritten.
    """
    copies_col = unique_column_name()
    copy_counts = (
        _sample_copy_counts(docs, config, quality)
        .groupBy(DOCUMENT_KEY_COLUMN)
        .agg(ceil(avg("copies")).cast("int").alias(copies_col))
        .filter(col(copies_col) > 0)
    )
    epochs = explode(sequence(lit(1), copies_col))
    return (
        join_on_document_key(docs, copy_counts, "inner")
        .withColumn("epoch", epochs)
        .drop(copies_col)
    )


def _sample_copy_counts(
    docs: DataFrame, config: MixConfig, quality: Column | None
) -> DataFrame:
    keyed_docs = scratch_table(
        _assign_sampling_keys(docs, config.seed, quality), "mix-tickets"
    )
    sources = keyed_docs.groupBy("origin").agg(F.sum("size").alias("source_size"))
    ranked_docs = walk_in_slices(
        keyed_docs, ["origin"], ["arrival", DOCUMENT_KEY_COLUMN], sums=["size"]
    )
    docs_with_targets = adaptive_join(
        ranked_docs, _compute_source_targets(sources, config), ["origin"]
    )

    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - full_epochs * col("source_size")
    midpoint_in_budget = col("running_size") - col("size") / 2 < remainder
    return docs_with_targets.withColumn(
        "copies", full_epochs + midpoint_in_budget.cast("int")
    )


def _assign_sampling_keys(
    docs: DataFrame, seed: int, quality: Column | None
) -> DataFrame:
    """Compute word counts and sampling keys. Wrap the source in a struct for null-safe joins."""
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    if quality is None:
        symbol_run_count = regexp_count(
            text_or_empty(), lit(r"[^ \p{L}\p{M}\p{N}\s.,]+")
        )
        quality = greatest(1 - symbol_run_count / (word_count + 1), lit(MIN_QUALITY))
    scored_docs = docs.select(
        document_key(),
        struct("source").alias("origin"),
        word_count.alias("size"),
        nanvl(quality.cast("double"), lit(0.0)).alias("quality"),
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), DOCUMENT_KEY_COLUMN), 11) + 1
    ) / float(2**53)
    sampling_key = when(col("quality") > 0, -ln(uniform) / col("quality"))
    return scored_docs.withColumn("arrival", sampling_key.otherwise(float("inf"))).drop(
        "quality"
    )


def _compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget in proportion to weight, capping each source at its limit.

    Sources saturate in order of limit / weight. Each source yields a candidate rate: remaining
    budget over remaining weight, assuming only the preceding sources are saturated. No candidate
    exceeds the true rate and one equals it, so the maximum is the true rate.
    """
    weight, limit = col("weight"), col("limit")
    source_limits = _assign_source_weights(sources, config.weights).withColumn(
        "limit", col("source_size") * float(config.max_epochs)
    )
    saturation_order = try_divide(limit, weight).asc_nulls_last()
    running_totals = walk_in_slices(
        source_limits,
        [],
        [saturation_order, "origin"],
        ["source_size", "limit", "weight"],
    )
    remaining_words = (
        col("total_source_size") * config.budget - col("running_limit") + limit
    )
    remaining_weight = col("total_weight") - col("running_weight") + weight
    rate = (
        running_totals.filter(weight > 0)
        .agg(F.max(remaining_words / remaining_weight))
        .first()[0]
        or 0.0
    )
    return running_totals.select(
        "origin", "source_size", least(limit, weight * rate).alias("target")
    )


def _assign_source_weights(
    sources: DataFrame, weights: Mapping | Sequence
) -> DataFrame:
    source = col("origin.source")
    if isinstance(weights, Mapping):
        weight_exprs = [
            when(source.eqNullSafe(name), value) for name, value in weights.items()
        ]
        return sources.withColumn(
            "weight", coalesce(*weight_exprs, lit(0)).cast("double")
        )
    ranked_sources = walk_in_slices(sources, [], [source.asc_nulls_last()])
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    assigned_weight = lit([float(weight) for weight in weights])[weight_index]
    return ranked_sources.withColumn("weight", assigned_weight).drop("position")
