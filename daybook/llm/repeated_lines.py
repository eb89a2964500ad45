"""Remove lines repeated across many documents, such as menus, licences and signatures."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    left,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from daybook.llm.documents import (
    DOCUMENT_KEY_COLUMN,
    join_on_document_key,
    document_key,
    unique_column_name,
    text_or_empty,
)
from daybook.llm.groups import with_group_totals
from daybook.session import scratch_table


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Deduplicate lines of ``text`` across documents, adding ``n_lines`` and ``n_dropped``.

    Texts are split on line feeds. Lines are normalised for comparison by trimming ASCII whitespace
    and lowercasing A-Z. A normalised line of at least ``min_length`` code points that appears under
    at least ``min_documents`` distinct ids is removed from all but the document with the largest id.

    Null or empty text counts as one empty line and is returned as an empty string. Rows with the
    same id, including null, count as one document, and duplicate rows get the same result. Empty
    input returns no rows. Other columns are passed through, unless they share a name with an output
    column.

    Only line digests and positions are shuffled to identify the lines to drop.
    """
    lines = docs.select(
        document_key(), posexplode(_split_lines()).alias("position", "line")
    )
    trimmed_line = btrim("line", lit(string.whitespace))
    digests = lines.filter(length(trimmed_line) >= min_length).select(
        DOCUMENT_KEY_COLUMN,
        "position",
        struct(f"{DOCUMENT_KEY_COLUMN}.doc_id").alias("holder"),
        unhex(left(sha2(_ascii_lower(trimmed_line), 256), lit(32))).alias("digest"),
    )
    repeated_lines = with_group_totals(
        scratch_table(digests, "line-digests"),
        ["digest"],
        [count_distinct("holder").alias("holders"), F.max("holder").alias("keeper")],
        spread_by="holder",
        having=col("holders") >= min_documents,
    )
    positions_col = unique_column_name()
    positions_to_drop = (
        repeated_lines.filter(col("holder") != col("keeper"))
        .groupBy(DOCUMENT_KEY_COLUMN)
        .agg(collect_set("position").alias(positions_col))
    )
    return _remove_lines(
        join_on_document_key(docs, positions_to_drop), coalesce(positions_col, array())
    ).drop(positions_col)


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster, but is only safe for ASCII-only text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def _remove_lines(docs: DataFrame, positions_to_drop: Column) -> DataFrame:
    lines_col = unique_column_name()
    lines = col(lines_col)
    positions_to_keep = array_except(
        sequence(lit(0), size(lines) - 1), positions_to_drop
    )
    output_columns = {
        "text": array_join(
            transform(positions_to_keep, lambda position: lines[position]), "\n"
        ),
        "n_lines": size(lines).cast("bigint"),
        "n_dropped": size(positions_to_drop).cast("bigint"),
    }
    return (
        docs.withColumn(lines_col, _split_lines())
        .withColumns(output_columns)
        .drop(lines_col)
    )
