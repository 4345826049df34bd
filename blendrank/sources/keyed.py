"""A merge-on-read table with one current row per key, designed for small upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from blendrank.sources.versioned import VersionedTable


class KeyedTable:
    """A table that stores updates separately and merges them with the base on read. Keys must not be null.

    Every ``max_updates`` updates are compacted into a new base, which limits the number of folders a reader opens.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        max_updates: int = 32,
    ):
        self.spark = spark
        self.schema = schema
        self._key = key
        self._max_updates = max_updates
        self._base = VersionedTable(spark, path, schema)
        self._updates = VersionedTable(
            spark, f"{path}/updates", schema, versions_kept=2 * max_updates
        )

    def read(self) -> DataFrame:
        # List pending updates before reading the base so a concurrent compaction cannot cause missed updates.
        update_folders = self._pending()
        base_df = self._base.read()
        if not update_folders:
            return base_df
        updates_df = self.spark.read.schema(self.schema).parquet(*update_folders)
        latest_df = updates_df.groupBy(self._key).agg(
            max_by(struct("*"), "_metadata.file_path").alias("row")
        )
        return (
            base_df.join(latest_df, self._key, "anti")
            .select(*self.schema.names)
            .union(latest_df.select("row.*"))
        )

    def update(self, df: DataFrame) -> None:
        """Upsert rows by key. Keys must be unique within ``df``."""
        version = max(self._base.version(), self._updates.version()) + 1
        self._updates.publish(df, version)
        if len(self._pending()) >= self._max_updates:
            self._base.publish(self.read(), version)

    def _pending(self) -> list[str]:
        return list(self._updates.folders_after(self._base.version()))
