"""String normalization: null tokens, surrounding whitespace and blank values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    btrim,
    col,
    lit,
    nullif,
    substring,
    when,
)

from daybook.functions.caching import cache_expression

# Missing-value placeholders used by spreadsheets and export tools.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Unicode whitespace (highest code point U+3000), plus the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def null_if_token(cell: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace exact null tokens with null. Tokens with surrounding whitespace are unchanged."""
    return when(~_is_token(cell, tokens), cell)


def trim_white_space(cell: Column) -> Column:
    """Strip all leading and trailing whitespace; Spark's ``trim`` only strips plain spaces."""
    return when(_is_unpadded(cell), cell).otherwise(_strip(cell))


def trim_to_null(cell: Column) -> Column:
    """Strip leading and trailing whitespace, returning null if the result is empty."""
    return when(_is_unpadded(cell), cell).otherwise(nullif(_strip(cell), lit("")))


def clean_text(cell: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return the trimmed value, or null if the input is blank or a null token."""
    return when(~_is_token(cell, tokens), trim_to_null(cell))


def _is_token(cell: Column, tokens: Sequence[str]) -> Column:
    return array_contains(_string_array_literal(tuple(tokens)), cell)


@cache_expression
def _string_array_literal(texts: tuple[str, ...]) -> Column:
    return lit(list(texts)).cast("array<string>")


def _strip(cell: Column) -> Column:
    return btrim(cell, lit(WHITE_SPACE))


def _is_unpadded(cell: Column) -> Column:
    """Return true only if the first and last characters are visible ASCII.

    Nearly all values take this fast path, and checking two bytes is far cheaper than ``btrim``,
    which decodes the entire string.
    """
    last_byte = substring(cell.cast("binary"), -1, 1)
    return cell.between("!", "~") & last_byte.between(b"!", b"~")
