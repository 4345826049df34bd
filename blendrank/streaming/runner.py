"""Shared helpers for reading streams and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from blendrank.sources.scratch import short_lived_tables


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1_000
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a streaming DataFrame."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def start_job(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    output: str,
    name: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that triggers every ``interval``, such as ``"1 minute"``.

    Without an interval, the query processes all available input and stops.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        short_lived_tables()(handle_batch)
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{output}/_progress/{name}").start()
