"""Helpers for computing document annotations separately from the text and joining them back."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, xxhash64

from daybook.operators.skew import adaptive_join

DOCUMENT_KEY_COLUMN = "document"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct("doc_id", xxhash64(text_or_empty()).alias("version")).alias(
        DOCUMENT_KEY_COLUMN
    )


def unique_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_on_document_key(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``docs`` to ``annotations``, which must have at most one row per ``document_key``.

    The size of ``annotations`` is checked first. If it can be broadcast, no text is shuffled.
    """
    join_key = unique_column_name()
    annotations = annotations.withColumnRenamed(DOCUMENT_KEY_COLUMN, join_key)
    keyed_docs = docs.drop(*annotations.columns).withColumn(join_key, document_key())
    return adaptive_join(keyed_docs, annotations, [join_key], how).drop(join_key)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``df`` as top-level columns."""
    struct_col = unique_column_name()
    with_struct = df.withColumn(struct_col, struct)
    field_names = with_struct.schema[struct_col].dataType.names
    return (
        with_struct.drop(*field_names).select("*", f"{struct_col}.*").drop(struct_col)
    )
