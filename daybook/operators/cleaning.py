"""Parse raw strings into typed columns without dropping rows or failing on malformed values."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, lower, when

from daybook.functions.caching import cache_expression
from daybook.functions.parsing import Parser, parse_date, parse_number, parse_timestamp
from daybook.functions.text import NULL_TOKENS, clean_text, named

ORDER_PARSERS: Mapping[str, Parser] = {
    "order_date": parse_date,
    "status": lower,
    "ingested_at": parse_timestamp,
}
ITEM_PARSERS: Mapping[str, Parser] = {
    "quantity": parse_number,
    "unit_price": parse_number,
    "ingested_at": parse_timestamp,
}


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of all string columns."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def standardize(
    raw_df: DataFrame,
    parsers: Mapping[str, Parser],
    null_tokens: Sequence[str] = NULL_TOKENS,
    subset: Collection[str] | None = None,
) -> DataFrame:
    """Clean all string columns, including extra ones, then parse those listed in ``parsers``.

    If ``subset`` is given, all other columns are left unchanged.
    """
    string_cols = [
        name for name in get_string_columns(raw_df) if subset is None or name in subset
    ]
    tokens = tuple(null_tokens)
    # Clean and parse in separate projections, because a parser references its input several times.
    cleaned_df = raw_df.withColumns(
        {name: _clean_column(name, tokens) for name in string_cols}
    )
    return cleaned_df.withColumns(
        {
            name: _parsed(name, parse)
            for name, parse in parsers.items()
            if name in string_cols
        }
    )


def standardize_orders(
    raw_df: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Clean order versions, lowercase the status, and parse the date and ingestion timestamp."""
    return standardize(raw_df, ORDER_PARSERS, null_tokens)


def standardize_items(
    raw_df: DataFrame,
    null_tokens: Sequence[str] = NULL_TOKENS,
    subset: Collection[str] | None = None,
) -> DataFrame:
    """Clean items, and parse the decimal quantity and price and the ingestion timestamp."""
    return standardize(raw_df, ITEM_PARSERS, null_tokens, subset)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``where``, but block predicate pushdown. Use this on newly parsed columns.

    Spark would push the filter below the cleaning step by inlining the parser once per column
    reference. That parses each value several times and makes the generated method too large for
    the JVM to compile. A generator that yields zero or one rows is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(0))))).drop("_kept")


@cache_expression
def _clean_column(name: str, null_tokens: tuple[str, ...]) -> Column:
    return clean_text(named(name), null_tokens)


@cache_expression
def _parsed(name: str, parse: Parser) -> Column:
    return parse(col(name))
