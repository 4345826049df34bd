"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from blendrank.sources.files import ManagedFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory that is removed at exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    fallback = ManagedFolder(spark, tempfile.gettempdir(), "blendrank")
    sc.setCheckpointDir(fallback.path)
    fallback.remove_at_exit()
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return ManagedFolder(spark, get_shared_folder(spark), label).path


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly write ``rows`` to a temporary Parquet table, kept until the application exits, and read it back.

    Unlike a cache, the table survives executor loss and truncates the lineage. Spark also knows its actual size
    when planning a join, so it is broadcast only if it is under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    spark = rows.sparkSession
    folder = ManagedFolder(spark, get_shared_folder(spark), "stage")
    rows.write.parquet(folder.path, compression=compression)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(folder.remove)
    else:
        folder.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """On exit, drop the tables that :func:`materialize` created in the block. Required for long-running jobs."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize_iteration_state(
    state_df: DataFrame, max_local_rows: int = 1_000
) -> DataFrame:
    """Materialize iteration state: on the driver up to ``max_local_rows`` rows, otherwise with :func:`materialize`."""
    head = state_df.limit(max_local_rows + 1).toArrow()
    if head.num_rows > max_local_rows:
        return materialize(state_df)
    return state_df.sparkSession.createDataFrame(head, state_df.schema)
