"""Reading and writing a batch's dated orders and items CSV files.

Either file may also be a directory of numbered part files with matching headers.
"""

import csv
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    get,
    lit,
    nullif,
    raise_error,
    size,
    when,
)

from daybook.functions.csv_fields import (
    BYTE_ORDER_MARK,
    parse_header_names,
    is_blank,
    split_fields,
)
from daybook.operators.validation import REASON_COLUMN
from daybook.session import run_concurrently
from daybook.sources.csv_records import read_records
from daybook.sources.formats import CSV
from daybook.sources.storage import Location

ORDERS = "orders"
ITEMS = "order_items"

# Required columns for each source table. Extra columns are passed through.
REQUIRED_COLUMNS = {
    ORDERS: ("order_id", "customer_id", "order_date", "status", "ingested_at"),
    ITEMS: ("order_id", "quantity", "unit_price", "ingested_at"),
}

# File-level error codes, in the order they are checked.
MISSING_FILE = "missing_file"
MISSING_COLUMNS = "missing_columns"
MALFORMED_RECORD = "malformed_record"

# Names reserved for columns that the job adds.
_RESERVED_NAMES = ("", "line_id", "run_date", "duplicates_removed", REASON_COLUMN)
_FIRST_LINE = re.compile(
    rf"(?s){BYTE_ORDER_MARK}?(?:[ \t]*[\r\n])*(?P<line>[^\r\n]*)(?P<end>\r?\n?)(?P<following>.?)"
)


class Header(NamedTuple):
    """A raw header line and its line terminator, which applies to the whole file."""

    line: str
    line_end: str

    @property
    def names(self) -> tuple[str, ...]:
        """The unquoted column names."""
        return tuple(next(csv.reader([self.line])))


class BrokenFileError(ValueError):
    """Non-retryable error raised when a file cannot be loaded."""

    def __init__(self, path: str, fault: str, detail: str):
        super().__init__(f"{path} {detail}")
        self.path = path
        self.fault = fault


@contextmanager
def catching_malformed_records() -> Iterator[None]:
    """Re-raise task failures caused by malformed records as ``BrokenFileError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        match = re.search(r"Malformed record in '(.+?)': (.*)", str(error))
        if not match:
            raise
        detail = f"has a malformed record: {match[2]}"
        raise BrokenFileError(match[1], MALFORMED_RECORD, detail) from error


def parse_run_date(text: str) -> date:
    """Parse a run date, which must be a valid date in strict ``YYYY-MM-DD`` format."""
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text, re.ASCII):
            return date.fromisoformat(text)
    except (TypeError, ValueError):
        pass
    raise ValueError(
        f"The run date must be a real date written YYYY-MM-DD, not {text!r}"
    )


def batch_file_path(input_dir: str, table: str, run_date: date) -> str:
    """Return the path of a batch's orders or items file."""
    return f"{input_dir}/{table}_{run_date}.csv"


def read_batch(
    spark: SparkSession, input_dir: str, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Read a batch's raw orders and items. ``run_date`` selects files and does not filter rows."""
    readers = [
        partial(
            read_as_text,
            spark,
            batch_file_path(input_dir, table, run_date),
            REQUIRED_COLUMNS[table],
        )
        for table in (ORDERS, ITEMS)
    ]
    orders, items = run_concurrently(spark, *readers)
    return orders, items.drop("line_id")


def get_first_batch_error(
    spark: SparkSession, input_dir: str, run_date: date, error: BrokenFileError
) -> BrokenFileError:
    """Return the error to report for a failed batch: the orders file's if any, else ``error``."""
    orders_path = batch_file_path(input_dir, ORDERS, run_date)
    try:
        with catching_malformed_records():
            if error.path != orders_path:
                read_as_text(spark, orders_path).write.format("noop").mode(
                    "overwrite"
                ).save()
    except BrokenFileError as orders_error:
        return orders_error
    return error


def export_batch(
    raw_orders: DataFrame, raw_items: DataFrame, input_dir: str, run_date: date
) -> None:
    """Write raw rows as one batch of CSV part files, keeping orders in their source sequence."""
    spark = raw_orders.sparkSession
    orders = raw_orders.orderBy("line_id").drop("line_id", "run_date")
    items = raw_items.drop("run_date")
    run_concurrently(
        spark,
        lambda: CSV.replace(orders, batch_file_path(input_dir, ORDERS, run_date)),
        lambda: CSV.replace(items, batch_file_path(input_dir, ITEMS, run_date)),
    )


def read_as_text(
    spark: SparkSession, path: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read a CSV file with a header as string columns, plus a ``line_id`` that sorts in file order.

    Raises ``FileNotFoundError`` for a missing file and ``BrokenFileError`` for missing required
    columns. The line terminator (LF, CRLF or CR) is detected from the header. Blank lines are
    skipped, empty fields become null, and short records are padded with nulls. A record with too
    many fields or invalid quoting fails the action that reads it.
    """
    source = Location(spark, path)
    header = read_header(source)
    names = normalize_column_names(header.names)
    if missing := sorted(set(required) - set(names)):
        detail = f"lacks required columns: {', '.join(missing)}"
        raise BrokenFileError(path, MISSING_COLUMNS, detail)

    text, fields = col("text"), col("fields")
    header_error = format_string(
        "in %s, the header does not conform: %s", "line_id.part", text
    )
    is_record = (
        when(~col("is_header"), ~is_blank(text))
        .when(parse_header_names(text) == parse_header_names(lit(header.line)), False)
        .otherwise(_raise_malformed_record(source, header_error))
    )
    validated_fields = when(size(fields).between(1, len(names)), fields).otherwise(
        _raise_malformed_record(source, text)
    )
    columns = [nullif(get(fields, index), lit("")) for index in range(len(names))]
    return (
        read_records(spark, path, header.line_end)
        .filter(is_record)
        .withColumn("fields", split_fields(text))
        .withColumn("fields", validated_fields)
        .select("line_id", *columns)
        .toDF("line_id", *names)
    )


def normalize_column_names(header: Sequence[str]) -> list[str]:
    """Trim and lowercase column names, suffixing duplicate or reserved ones with their position."""
    names: list[str] = []
    for position, raw_name in enumerate(header, start=1):
        name = raw_name.strip().lower()
        while name in names or name in _RESERVED_NAMES:
            name = f"{name}_{position}"
        names.append(name)
    return names


def read_header(source: Location) -> Header:
    """Read the first non-blank line of a file, or of any one part file in a directory."""
    if not source.exists():
        raise FileNotFoundError(f"The input file {source.path} does not exist")
    for part in (
        (source / name for name in source.names()) if source.is_folder() else [source]
    ):
        for prefix in part.growing_starts():
            match = _FIRST_LINE.match(prefix.decode(errors="replace"))
            if match["following"]:
                break
        if match["line"].strip(" \t"):
            return Header(match["line"], "\r" if match["end"] == "\r" else "\n")
    return Header("", "\n")


def _raise_malformed_record(source: Location, record: Column) -> Column:
    return raise_error(concat(lit(f"Malformed record in '{source.path}': "), record))
