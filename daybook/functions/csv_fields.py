"""Expressions for parsing CSV records whose schema varies by row.

``from_csv`` requires a fixed schema and silently repairs invalid quoting. These expressions return
a plain array of fields and distinguish malformed records from records with missing fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

from daybook.functions.text import trim_white_space

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A field is either quoted, with embedded quotes escaped by doubling, or ends at the next comma.
_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_UNCLOSED_FIELD_PATTERN}"|(?!")[^,]*+)'


def is_blank(record: Column) -> Column:
    """Check whether the record is empty or contains only spaces and tabs."""
    return record.rlike(r"\A[ \t]*+\z")


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(
        rf"\A(?:{_FIELD_PATTERN},)*+{_UNCLOSED_FIELD_PATTERN}\z"
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields.

    Return null if a quoted field is unterminated or has text after its closing quote.
    """
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        transform(raw_fields, _unquote),
    )


def parse_header_names(header: Column) -> Column:
    """Return trimmed, lowercase column names, or an empty array for a null or malformed header."""
    fields = split_fields(regexp_replace(header, rf"\A{BYTE_ORDER_MARK}", ""))
    names = transform(fields, lambda name: lower(trim_white_space(name)))
    return coalesce(names, array())


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
