"""Quarantine for rejected pages, cards, cells and rows, so bad records neither fail a run nor get silently dropped."""

from collections.abc import Callable
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from blendrank.concurrency import run_concurrently
from blendrank.functions.quoting import literal, quote_columns
from blendrank.schemas import DATE, LONG, TEXT, schema
from blendrank.sources import files
from blendrank.sources.history import Dates, History
from blendrank.sources.versioned import VersionedTable

SCHEMA = schema(
    kind=TEXT, reason=TEXT, capture_id=LONG, date=DATE, record=TEXT, run=TEXT
)


class Quarantine:
    """A context manager that buffers rejected records and stores them in a single write on successful exit.

    Records are stored under their ``run`` name. A rerun overwrites its records instead of duplicating them.
    In ``strict`` mode nothing is quarantined: the first rejected record fails the job.
    """

    def __init__(self, path: str, run: str = "full", strict: bool = False):
        self._folder = f"{path}/{run}"
        self._run = run
        self._strict = strict
        self._refused: list[DataFrame] = []
        self._by_date: History | None = None

    def add(self, kind: str, df: DataFrame, reason: Column) -> None:
        """Reject the rows where ``reason`` is not null. Each row is serialized in full as JSON."""
        lineage_exprs = [
            (
                name
                if name in df.columns
                else f"CAST(NULL AS {SCHEMA[name].dataType.simpleString()}) AS {name}"
            )
            for name in ("capture_id", "date")
        ]
        metadata_exprs = (
            f"{literal(self._run)} AS run",
            f"{literal(kind)} AS kind",
            "_reason AS reason",
        )
        rejected_df = df.withColumn("_reason", reason).filter("_reason IS NOT NULL")
        record_expr = f"to_json(struct({quote_columns(df.columns)})) AS record"
        records_df = rejected_df.selectExpr(
            *metadata_exprs, *lineage_exprs, record_expr
        )
        if not self._strict:
            self._refused.append(records_df)
        elif first_row := records_df.first():
            raise ValueError(
                f"a {kind} is refused ({first_row.reason}): {first_row.record[:500]}"
            )

    def carry_over(self, records_df: DataFrame) -> None:
        """Buffer previously stored records so they are preserved when their date partitions are overwritten."""
        self._refused.append(records_df)

    def store_beside(
        self,
        write: Callable[[DataFrame], None],
        valid_df: DataFrame,
        dates: Dates | None = None,
    ) -> None:
        """Run :meth:`store` for the rejected records and ``write`` for ``valid_df`` concurrently.

        A failure can interrupt either write, so use this only in jobs that redo both on restart.
        """
        run_concurrently(
            valid_df.sparkSession, lambda: self.store(dates), lambda: write(valid_df)
        )

    def store(self, dates: Dates | None = None, origin: str = "rows") -> None:
        """Flush the buffered records. A run that always passes ``dates`` retains its records for other dates."""
        rejected_dfs, self._refused = self._refused, []
        if not rejected_dfs:
            return
        records_df = reduce(DataFrame.unionByName, rejected_dfs)
        if dates is None:
            VersionedTable(records_df.sparkSession, self._folder, SCHEMA).publish(
                records_df
            )
        else:
            self.by_date(records_df.sparkSession).replace(records_df, dates, origin)

    def store_new(self, dates: Dates) -> None:
        """Deduplicate the buffered records and append those not yet stored for ``dates``. Used for streaming."""
        records_df, self._refused = (
            reduce(DataFrame.union, self._refused).distinct(),
            [],
        )
        table = self.by_date(records_df.sparkSession)
        table.append(records_df.join(table.read(dates), ["kind", "record"], "anti"))

    def by_date(self, spark: SparkSession) -> History:
        """Return the table used when this run partitions its records by date."""
        self._by_date = self._by_date or History(spark, self._folder, SCHEMA)
        return self._by_date

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.store()


def filter_valid_rows(
    df: DataFrame, kind: str, reason: Column, quarantine: Quarantine | None
) -> DataFrame:
    """Return the rows where ``reason`` is null and quarantine the rest.

    Pass None as ``quarantine`` only for reports that exclude invalid rows by definition; load jobs must track them.
    """
    if quarantine:
        quarantine.add(kind, df, reason)
    return df.filter(reason.isNull())


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the current quarantined records of all runs."""
    run_paths = [f"{path}/{run}" for run in files.children(spark, path)]
    version_folders = [
        folder
        for run in run_paths
        if (folder := VersionedTable(spark, run, SCHEMA).current_folder())
    ]
    snapshot_dfs = [
        history.read()
        for run in run_paths
        if (history := History(spark, run, SCHEMA)).dates()
    ]
    return reduce(
        DataFrame.union,
        snapshot_dfs,
        files.read_parquet_folders(spark, version_folders, SCHEMA),
    )
