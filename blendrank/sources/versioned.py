"""Versioned tables that are fully rewritten on each publish, such as boards, current lines and live scores."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blendrank.functions.quoting import quoted
from blendrank.sources import files

_PUBLISHED_MARKER = "_PUBLISHED"


class VersionedTable:
    """A table that writes each version to a new Parquet directory ``v<number>-<id>``, committed with a marker file.

    Readers get the latest committed version, so they never see a partial write, and a job can read the table
    it is about to overwrite. A run deletes its own older versions as it publishes; versions from earlier runs are
    left to the storage retention policy. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, versions_kept: int = 3
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._versions_kept = versions_kept
        self._published: list[files.ManagedFolder] = []

    def version(self) -> int:
        """Return the current version number, or -1 if nothing has been published."""
        folder = self.current_folder()
        return _parse_version_number(folder) if folder else -1

    def read(self) -> DataFrame:
        folder = self.current_folder()
        return files.read_parquet_folders(
            self.spark, [folder] if folder else [], self.schema
        )

    def publish(self, df: DataFrame, version: int | None = None) -> None:
        """Publish ``df`` as the new version of the table.

        Pass a batch ID as ``version`` to make the write idempotent: it is skipped if the table is already at or
        past that version.
        """
        current_version = self.version()
        if version is None:
            version = current_version + 1
        if version <= current_version:
            return
        folder = files.ManagedFolder(self.spark, self.path, f"v{version:020d}")
        df.selectExpr(*map(quoted, self.schema.names)).write.parquet(
            folder.path, compression="zstd"
        )
        files.touch(self.spark, f"{folder.path}/{_PUBLISHED_MARKER}")
        self._published.append(folder)
        if len(self._published) > self._versions_kept:
            self._published.pop(0).remove()

    def current_folder(self) -> str | None:
        return next(self.folders_after(-1), None)

    def folders_after(self, version: int) -> Iterator[str]:
        """Yield the directories of published versions after ``version``, newest first."""
        for name in reversed(files.children(self.spark, self.path, "v*")):
            folder = f"{self.path}/{name}"
            if _parse_version_number(folder) > version and files.exists(
                self.spark, f"{folder}/{_PUBLISHED_MARKER}"
            ):
                yield folder


def _parse_version_number(folder: str) -> int:
    return int(folder.rpartition("/v")[2].split("-")[0])
