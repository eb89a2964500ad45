"""Output directories of the daily job: revenue, two quarantine datasets and a quality report.

The report is written last. Every output is written even when empty, so stale rejected rows from
an earlier run are never mistaken for current ones.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.operators.report import REPORT_SCHEMA, nest_report
from daybook.session import run_concurrently
from daybook.sources.formats import CSV, JSON
from daybook.sources.journal import Journal
from daybook.sources.storage import Location

REVENUE = "daily_revenue.csv"
REJECTED_ORDERS = "rejected_orders.csv"
REJECTED_ITEMS = "rejected_items.csv"
REPORT = "quality_report.json"
FAILURES = "failed_batches.json"

REVENUE_SCHEMA = "order_date date, total_revenue double, orders_count bigint"
FAILURE_SCHEMA = "run_date date, state string, failed_file string"


@dataclass(frozen=True)
class Outputs:
    """The results of one or more batches. Each DataFrame needs a ``run_date`` to be written."""

    revenue: DataFrame
    rejected_orders: DataFrame
    rejected_items: DataFrame
    figures: DataFrame
    started_at: datetime

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> "Outputs":
        """Return a copy with ``transform`` applied to all four DataFrames."""
        dfs = (self.revenue, self.rejected_orders, self.rejected_items, self.figures)
        return Outputs(*map(transform, dfs), self.started_at)

    def of(self, run_date: date) -> "Outputs":
        """Return the results filtered to ``run_date``."""
        return self.each(lambda df: df.filter(col("run_date") == run_date))


class _Folder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _path(self, name: str) -> str:
        return f"{self.path}/{name}"


class RunFolder(_Folder):
    """Output directory for a single batch. No report means the last run did not finish."""

    def write(self, outputs: Outputs) -> None:
        """Overwrite all outputs in the directory."""
        JSON.withdraw(self.spark, self._path(REPORT), REPORT_SCHEMA)
        run_concurrently(
            self.spark,
            lambda: self.write_revenue(outputs.revenue),
            lambda: self.write_rejects(outputs.rejected_orders, REJECTED_ORDERS),
            lambda: self.write_rejects(outputs.rejected_items, REJECTED_ITEMS),
        )
        self.write_report(outputs.figures, outputs.started_at)

    def write_revenue(self, revenue_df: DataFrame) -> None:
        """Write daily revenue sorted by date. One row per day always fits in a single file."""
        sorted_df = (
            revenue_df.drop("run_date")
            .repartition(1)
            .sortWithinPartitions("order_date")
        )
        CSV.replace(sorted_df, self._path(REVENUE))

    def write_rejects(self, rejected_df: DataFrame, name: str) -> DataFrame:
        """Write rejected rows to the quarantine output ``name`` and read them back."""
        return CSV.replace(rejected_df.drop("run_date"), self._path(name))

    def write_report(self, metrics_df: DataFrame, started_at: datetime) -> None:
        """Write the nested report, using the current time as the run's end time."""
        JSON.replace(
            nest_report(metrics_df, started_at).coalesce(1), self._path(REPORT)
        )

    def revenue(self) -> DataFrame:
        """Read the stored daily revenue."""
        return CSV.read(self.spark, self._path(REVENUE), REVENUE_SCHEMA)

    def report(self) -> DataFrame:
        """Read the stored nested report."""
        return JSON.read(self.spark, self._path(REPORT), REPORT_SCHEMA)


class DatedFolder(_Folder):
    """Output directory for multiple batches, with each output partitioned by run date."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._journal = Journal(Location(spark, self._path("journal")))

    def finished_dates(self) -> set[date]:
        """Return the run dates whose four outputs all come from the same finished run."""
        return set(self.fingerprints())

    def fingerprints(self) -> dict[date, str | None]:
        """Map each finished run date to its input fingerprint, or None if none was recorded."""
        finished = self._journal.latest().get("finished", {})
        return {
            date.fromisoformat(day): fingerprint
            for day, fingerprint in finished.items()
        }

    def write(
        self, outputs: Outputs, run_dates: Collection[date] | Mapping[date, str]
    ) -> None:
        """Overwrite the outputs for ``run_dates``, which may map dates to input fingerprints.

        The dates are marked unfinished until all outputs are written.
        """
        if not run_dates:
            return
        updates = (
            run_dates if isinstance(run_dates, Mapping) else dict.fromkeys(run_dates)
        )
        unchanged = {
            day: fp for day, fp in self.fingerprints().items() if day not in updates
        }
        self._note_finished(unchanged)

        def write_revenue() -> None:
            CSV.replace_run_dates(
                outputs.revenue, self._path(REVENUE), run_dates, ["order_date"]
            )

        def write_rejects(rejected_df: DataFrame, name: str) -> None:
            CSV.replace_large_run_dates(rejected_df, self._path(name), run_dates)

        run_concurrently(
            self.spark,
            write_revenue,
            lambda: write_rejects(outputs.rejected_orders, REJECTED_ORDERS),
            lambda: write_rejects(outputs.rejected_items, REJECTED_ITEMS),
        )
        self.write_reports(outputs.figures, outputs.started_at, run_dates)
        self._note_finished({**unchanged, **updates})

    def _note_finished(self, fingerprints: Mapping[date, str | None]) -> None:
        self._journal.append(
            {"finished": {str(day): fp for day, fp in fingerprints.items()}}
        )

    def write_reports(
        self,
        metrics_df: DataFrame,
        started_at: datetime,
        run_dates: Collection[date] = (),
    ) -> None:
        """Overwrite the nested report for each batch in ``metrics_df``."""
        JSON.replace_run_dates(
            nest_report(metrics_df, started_at), self._path(REPORT), run_dates
        )

    def write_failures(
        self, failures_df: DataFrame, run_dates: Collection[date]
    ) -> None:
        """Record which ``run_dates`` failed to load, and clear earlier failures for the rest."""
        df = failures_df.select("run_date", "state", "failed_file")
        JSON.replace_run_dates(df, self._path(FAILURES), run_dates)

    def revenue(self) -> DataFrame:
        """Read the stored daily revenue for all batches."""
        return CSV.read(
            self.spark, self._path(REVENUE), f"run_date date, {REVENUE_SCHEMA}"
        )

    def reports(self) -> DataFrame:
        """Read the stored nested reports."""
        return JSON.read(self.spark, self._path(REPORT), REPORT_SCHEMA)

    def failures(self) -> DataFrame:
        """Read the batches that failed to load, each with its error code and failed file."""
        return JSON.read(self.spark, self._path(FAILURES), FAILURE_SCHEMA)
