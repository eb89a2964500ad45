"""Consolidation of quarantines with differing schemas into order and item review tables."""

from collections import defaultdict
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructField, StructType

from daybook.operators.validation import REASON_COLUMN
from daybook.plans.book import union_sources
from daybook.plans.daily.landing import SCANNED_COLUMNS, run_ready_batches
from daybook.session import create_empty_df, new_scratch_path
from daybook.sources.csv_files import ITEMS, ORDERS, read_header
from daybook.sources.formats import CSV, PARQUET
from daybook.sources.landed import KNOWN_COLUMNS, Landing
from daybook.sources.outputs import REJECTED_ITEMS, REJECTED_ORDERS, DatedFolder
from daybook.sources.storage import Location

# Quarantine name and non-string column types for each source table.
QUARANTINES = {
    ORDERS: (REJECTED_ORDERS, {"order_date": "date"}),
    ITEMS: (
        REJECTED_ITEMS,
        {"quantity": "decimal(18,6)", "unit_price": "decimal(18,6)"},
    ),
}


def read_quarantined_rows(
    folder: DatedFolder, table: str, run_dates: Collection[date]
) -> DataFrame:
    """Read typed rejected rows for ``run_dates``, merging the schemas of their partitions.

    Each partition's schema comes from its own header. Partitions with equal headers share a scan.
    """
    name, column_types = QUARANTINES[table]
    root = Location(folder.spark, folder.path) / name
    dates_by_header = defaultdict(list)
    for run_date in run_dates:
        if (partition := root / f"run_date={run_date}").exists():
            dates_by_header[read_header(partition).names].append(run_date)
    base_schema = _build_schema(
        ["run_date", *KNOWN_COLUMNS[table], "note", REASON_COLUMN], column_types
    )
    combined = create_empty_df(folder.spark, base_schema)
    for header, dates in dates_by_header.items():
        df = CSV.read(
            folder.spark, root.path, _build_schema([*header, "run_date"], column_types)
        )
        combined = combined.unionByName(df.filter(col("run_date").isin(dates)), True)
    return combined


def consolidate_quarantines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process landed batches, write their rejects to two review tables, and return the union."""
    folder = DatedFolder(spark, output_dir or new_scratch_path(spark, "review"))
    run_dates = run_ready_batches(Landing.read(spark, data_dir), folder)

    def write_review_table(table: str) -> DataFrame:
        rejects = read_quarantined_rows(folder, table, run_dates)
        review_df = PARQUET.replace(rejects, f"{folder.path}/review_{table}")
        return review_df.select(
            "run_date", *KNOWN_COLUMNS[table], "note", REASON_COLUMN
        )

    combined = union_sources(write_review_table(ORDERS), write_review_table(ITEMS))
    return combined.select(
        "run_date", "source_table", *SCANNED_COLUMNS, "note", REASON_COLUMN
    )


def _build_schema(names: list[str], types: Mapping[str, str]) -> StructType:
    types = {"run_date": "date", "ingested_at": "timestamp", **types}
    return StructType(
        [StructField(n, DataType.fromDDL(types.get(n, "string"))) for n in names]
    )
