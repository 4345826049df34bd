"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blendrank.functions.quoting import quoted


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted relative paths under ``folder`` that match a glob, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, re.sub(r"[*?[\]{}]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or [])
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def read_parquet_folders(
    spark: SparkSession, folders: list[str], schema: StructType, **options: str
) -> DataFrame:
    """Read Parquet files from zero or more folders, with columns in schema order."""
    if not folders:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*folders)
        .selectExpr(*map(quoted, schema.names))
    )


class ManagedFolder:
    """A uniquely named folder. Only managed folders are ever deleted, and only by the run that created them."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self, parent: str | None = None) -> None:
        """Delete the folder, or the same-named one under ``parent`` (partitioned writes create one per partition)."""
        fs, hadoop_path = _get_filesystem_and_path(
            self._spark, f"{parent}/{self.name}" if parent else self.path
        )
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Register the folder for deletion when the application exits. The folder must already exist."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)
