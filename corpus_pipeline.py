"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage consumes the previous stage's output. All but the last are filters that preserve every
input column, including extra ones. Every stage processes texts without truncation, treats null
text as empty, sorts null IDs first, and returns an empty DataFrame for empty input.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from daybook.llm.contamination import drop_contaminated
from daybook.llm.exact_duplicates import drop_exact_duplicates
from daybook.llm.language import drop_unidentified, train_dictionaries
from daybook.llm.mixing import MixConfig, mix_corpus
from daybook.llm.near_duplicates import drop_near_duplicates
from daybook.llm.tables import BENCHMARK, DOCUMENTS
from daybook.session import new_scratch_path
from daybook.sources.journal import Journal
from daybook.sources.storage import Location


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have no clear best language match.

    Language dictionaries are trained on the documents' own labels, so fully unlabeled input gives
    an empty result. A null label alone does not drop a row, but a tie between languages does.
    Duplicate rows are kept or dropped together.
    """
    return drop_unidentified(docs, train_dictionaries(docs))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping a single row with the largest ID for each text."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping a single row with the largest ID in each cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows, including duplicates, that contain a benchmark item from ``sf_dir``."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the default mix, returning a row each time a document is sampled, with its ``epoch``.

    A null source is treated as its own source, and duplicate rows are counted separately.
    """
    return mix_corpus(docs, MixConfig())


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_sources),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to Parquet in ``work_dir``.

    ``work_dir`` defaults to a new path in the shared scratch directory. Reusing it resumes an
    interrupted run after the last completed stage, so the input must not change between attempts.
    """
    work_location = Location(spark, work_dir or new_scratch_path(spark, "corpus"))
    journal = Journal(work_location / "journal")
    progress = journal.latest() or {"input": str(sf_dir), "tables": {}}
    if progress["input"] != str(sf_dir):
        raise ValueError(
            f"{work_location.path} holds a run over {progress['input']}, not over {sf_dir}"
        )

    docs = DOCUMENTS.read(spark, sf_dir)
    tables = progress["tables"]
    for name, stage in STAGES:
        if name not in tables:
            tables = {**tables, name: f"{name}-{uuid.uuid4().hex}"}
            stage(spark, docs, sf_dir).write.parquet(
                (work_location / tables[name]).path
            )
            journal.append({**progress, "tables": tables})
        docs = spark.read.parquet((work_location / tables[name]).path)
    return docs
