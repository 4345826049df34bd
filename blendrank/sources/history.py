"""History tables: append-only Parquet tables partitioned by snapshot date.

    <table>/date=2025-08-29/write=0000000007-replace-<id>/part-*.parquet
    <table>/_complete/write=0000000007-replace-<id>

A write is visible only once its commit marker exists, so writes are atomic even on object stores. A replacement
supersedes earlier writes for its dates instead of deleting them, so it cannot lose a snapshot or break a reader.
A write can have a one-word ``origin`` tag, which precedes the id in the folder name and so is stored with the rows.
"""

import datetime as dt
from collections import defaultdict
from collections.abc import Collection
from functools import cache
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from blendrank.functions.dates import is_in_dates
from blendrank.functions.quoting import quoted
from blendrank.sources import files

Dates = Collection[dt.date]


class History:
    """A table of snapshots, created on first write. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._own_writes: dict[str, files.ManagedFolder] = {}

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read all snapshots, or only those for ``dates``. Other partitions are pruned before file listing."""
        active_folders = [
            folder for folders in self.pieces(dates).values() for folder in folders
        ]
        return files.read_parquet_folders(
            self.spark, active_folders, self.schema, basePath=self.path
        )

    def dates(self, candidate_dates: Dates | None = None) -> list[dt.date]:
        """Return the dates of non-empty snapshots in ascending order, without reading any data."""
        return [
            date
            for date, writes in self._complete_writes(candidate_dates).items()
            if not files.exists(self.spark, f"{writes[-1]}/_EMPTY")
        ]

    def pieces(self, dates: Dates | None = None) -> dict[dt.date, list[str]]:
        """Return the active write folders of each snapshot, oldest first."""
        return {
            date: _get_active_writes(writes)
            for date, writes in self._complete_writes(dates).items()
        }

    def superseded(self) -> list[str]:
        """Return the superseded write folders, which an operator may delete."""
        return [
            folder
            for writes in self._complete_writes().values()
            for folder in _hidden(writes)
        ]

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        origin: str = "rows",
        arranged: bool = False,
    ) -> None:
        """Append rows without deduplication, so appending a run twice stores it twice.

        An append-only stream can pass ``batch_id`` with every write for idempotency: committed batches are skipped.
        """
        if batch_id is None or not files.children(
            self.spark, f"{self.path}/_complete", f"write={batch_id:010d}-*"
        ):
            sequence_no = self._next_number() if batch_id is None else batch_id
            self._mark_complete(
                self._write(rows, sequence_no, f"append-{origin}", arranged)
            )

    def replace(
        self,
        rows: DataFrame,
        dates: Dates | None = None,
        origin: str = "rows",
        arranged: bool = False,
    ) -> None:
        """Overwrite the snapshots for ``dates`` (by default, the dates in ``rows``) with their matching rows, if any.

        With ``arranged``, the input partitioning is preserved and each partition writes one file per date.
        """
        filtered_df = rows if dates is None else rows.filter(is_in_dates(dates))
        write = self._write(
            filtered_df, self._next_number(), f"replace-{origin}", arranged
        )
        written_dates = set(
            map(
                _parse_partition_date,
                files.children(self.spark, self.path, f"date=*/{write.name}"),
            )
        )
        empty_dates = set(dates or []) - written_dates
        for date in empty_dates:
            files.touch(self.spark, f"{self.path}/date={date}/{write.name}/_EMPTY")
        self._mark_complete(write)
        # A stream overwrites the same dates repeatedly and would fill the disk without this cleanup.
        if len(self._own_writes) > 2:
            self.remove_own_superseded(written_dates | empty_dates, spare_previous=True)

    def remove_own_superseded(self, dates: Dates, spare_previous: bool = False) -> None:
        """Delete this instance's superseded writes. ``spare_previous`` retains the prior version for active readers."""
        for writes in self._complete_writes(dates).values():
            for folder in _hidden(_hidden(writes) if spare_previous else writes):
                if own_write := self._own_writes.get(basename(folder)):
                    own_write.remove(parent=dirname(folder))

    def _write(
        self, rows: DataFrame, sequence_no: int, label: str, arranged: bool = False
    ) -> files.ManagedFolder:
        write = files.ManagedFolder(
            self.spark, self.path, f"write={sequence_no:010d}-{label}"
        )
        self._own_writes[write.name] = write
        rows = rows.selectExpr(*map(quoted, self.schema.names))
        # Rebalance to avoid small files while still spreading a large date partition across many tasks.
        rows = rows if arranged else rows.hint("rebalance", "date")
        output_df = rows.withColumn("write", lit(write.name.removeprefix("write=")))
        output_df.write.partitionBy("date", "write").mode("append").parquet(
            self.path, compression="zstd"
        )
        return write

    def _mark_complete(self, write: files.ManagedFolder) -> None:
        files.touch(self.spark, f"{self.path}/_complete/{write.name}")

    def _next_number(self) -> int:
        return (
            max(
                map(
                    number_of,
                    files.children(self.spark, f"{self.path}/_complete", "write=*"),
                ),
                default=-1,
            )
            + 1
        )

    def _complete_writes(self, dates: Dates | None = None) -> dict[dt.date, list[str]]:
        """Return the committed write folders for each date, oldest first."""
        is_committed = cache(
            lambda name: files.exists(self.spark, f"{self.path}/_complete/{name}")
        )
        date_glob = "*" if dates is None else "{" + ",".join(map(str, set(dates))) + "}"
        writes_by_date = defaultdict(list)
        for folder in files.children(
            self.spark, self.path, f"date={date_glob}/write=*"
        ):
            if is_committed(basename(folder)):
                writes_by_date[_parse_partition_date(folder)].append(
                    f"{self.path}/{folder}"
                )
        return writes_by_date


def number_of(folder: str) -> int:
    return int(folder.rpartition("=")[2].split("-")[0])


def parse_origin(folder: str) -> str:
    return basename(folder).split("-")[-2]


def _parse_partition_date(folder: str) -> dt.date:
    return dt.date.fromisoformat(dirname(folder).removeprefix("date="))


def _get_active_writes(writes: list[str]) -> list[str]:
    """Return the writes that make up a snapshot: the latest replacement and all subsequent appends."""
    return writes[
        max(
            (i for i, folder in enumerate(writes) if "-replace-" in basename(folder)),
            default=0,
        ) :
    ]


def _hidden(writes: list[str]) -> list[str]:
    return writes[: -len(_get_active_writes(writes))]
