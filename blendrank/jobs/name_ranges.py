"""Data-skipping index of the min and max player name in each file of a history that is sorted by name.

Parquet statistics skip the rows of other names, but only after a task has opened the file. With this index, a query for
one name neither lists nor opens the other files, so it reads about one file per date regardless of the file count.
"""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, when

from blendrank.schemas import DATE, TEXT, schema
from blendrank.sources import files
from blendrank.sources.history import History, number_of
from blendrank.sources.versioned import VersionedTable

_NAMES_SCHEMA = schema(player=TEXT, date=DATE, write=TEXT)

# ``piece`` is the path of a write folder relative to its history, so a warehouse can be moved.
_RANGES_SCHEMA = schema(piece=TEXT, file=TEXT, first=TEXT, last=TEXT)


class NameRangeIndex:
    """An index with one row per file. It is only an optimization: unindexed write folders are read in full."""

    def __init__(self, history: History, path: str):
        self._history = history
        self._table = VersionedTable(history.spark, path, _RANGES_SCHEMA)

    def update(self) -> None:
        """Index the folders written since the last update, reading only player names, and drop superseded entries."""
        version = self._table.version()
        write_paths = [
            path for paths in self._history.pieces().values() for path in paths
        ]
        new_paths = [path for path in write_paths if number_of(path) > version]
        if not new_paths:
            return
        names = files.read_parquet_folders(
            self._history.spark, new_paths, _NAMES_SCHEMA, basePath=self._history.path
        ).selectExpr(
            "concat('date=', `date`, '/write=', `write`) AS piece",
            "_metadata.file_name AS file",
            "player",
        )
        new_ranges = names.groupBy("piece", "file").agg(
            F.min("player").alias("first"), F.max("player").alias("last")
        )
        retained_ranges = self._table.read().filter(
            col("piece").isin(*map(self._relative, write_paths))
        )
        self._table.publish(
            retained_ranges.unionByName(new_ranges).hint("rebalance"),
            max(map(number_of, new_paths)),
        )

    def paths(self, write_paths: list[str], player: str) -> list[str]:
        """Prune ``write_paths`` to the files and folders that may contain rows for ``player``."""
        if not write_paths:
            return []
        matching_files = collect_list(
            when(lit(player).between(col("first"), col("last")), col("file"))
        )
        files_by_path = dict(
            self._table.read().groupBy("piece").agg(matching_files).collect()
        )
        unindexed_paths = [
            path for path in write_paths if self._relative(path) not in files_by_path
        ]
        return unindexed_paths + [
            f"{path}/{file}"
            for path in write_paths
            for file in files_by_path.get(self._relative(path), ())
        ]

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self._history.path}/")
