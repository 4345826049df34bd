"""Shared DataFrame utilities: staging tables, join keys and skew-resistant aggregations."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from blendrank.operators.partitions import full_parallelism, salt
from blendrank.sources.files import ManagedFolder
from blendrank.sources.scratch import (
    materialize,
    get_shared_folder,
    short_lived_shuffles,
    short_lived_tables,
)

Total = tuple[Callable[[str], Column], str]

_HOT_KEY_THRESHOLD = 32
_MAX_HOT_KEYS = 20_000


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` as a table in the shared folder, and clean up the shuffles that produced it."""
    with short_lived_shuffles(rows.sparkSession):
        return materialize(rows, compression="zstd")


@contextmanager
def workspace() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Drop the tables staged in the block on exit. Yield a :func:`stage` function for results that must outlive it."""
    outer_context = copy_context()
    with short_lived_tables():
        yield partial(outer_context.run, stage)


def apply_in_stages(
    rows: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materializing each result and dropping it once the next one has been written."""
    spark, previous_folder = rows.sparkSession, None
    for step in steps:
        folder = ManagedFolder(spark, get_shared_folder(spark), "step")
        with short_lived_tables(), short_lived_shuffles(spark):
            result = step(rows)
            result.write.parquet(folder.path, compression="zstd")
        folder.remove_at_exit()
        if previous_folder:
            previous_folder.remove()
        rows = spark.read.schema(result.schema).parquet(folder.path)
        previous_folder = folder
    return rows


def utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def document_key(docs: DataFrame) -> Column:
    """Build a non-null join key from a document's id and text hash. The id is available as its ``doc_id`` field."""
    # Match the type as read back from a table. A cast inside a join would stop the next step from reusing its shuffle.
    stored_type = f"struct<doc_id: {dict(docs.dtypes)['doc_id']}, text_hash: bigint>"
    return struct(docs["doc_id"], xxhash64(docs["text"])).cast(stored_type)


def with_group_totals(
    rows: DataFrame, key: str, spread_by: str, **totals: Total
) -> DataFrame:
    """Add aggregates over each non-null key, like a window function, but salt the key to avoid skew.

    Each total is a pair such as ``(F.sum, "size")``, whose function must also be able to merge its own partial
    aggregates. ``rows`` is read twice.
    """
    salted = rows.withColumn("_salt", salt(rows.sparkSession, spread_by))
    partials = salted.groupBy(key, "_salt").agg(
        *(agg(column).alias(name) for name, (agg, column) in totals.items())
    )
    merged = partials.withColumns(
        {
            name: agg(name).over(Window.partitionBy(key))
            for name, (agg, _) in totals.items()
        }
    )
    # The totals grow with the input, so use a sort-merge join rather than a broadcast.
    return salted.join(merged.hint("merge"), [key, "_salt"]).drop("_salt")


def join_totals(rows: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` to ``totals``, which has one row per key with that key's row count in ``n_rows``.

    A bounded number of hot keys is broadcast so that their rows are not shuffled. No other key can skew the shuffle.
    """
    hot_totals = (
        totals.filter(f"n_rows > {_HOT_KEY_THRESHOLD}")
        .orderBy(desc("n_rows"), key)
        .limit(_MAX_HOT_KEYS)
    )
    cold_rows = rows.join(broadcast(hot_totals), key, "anti")
    return rows.join(broadcast(hot_totals), key).union(
        cold_rows.join(totals.hint("merge"), key)
    )


def merge_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent ``[first, end)`` intervals within each group of ``keys``."""
    window = Window.partitionBy(*keys).orderBy("first", "end")
    max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    marked = intervals.withColumn(
        "_opening", when(coalesce(col("first") > max_end, lit(True)), col("first"))
    )
    filled = marked.withColumn("first", F.max("_opening").over(window))
    return filled.groupBy(*keys, "first").agg(F.max("end").alias("end"))


def block_starts(blocks: DataFrame, weight_col: str) -> tuple[Column, int]:
    """Return the cumulative weight of the blocks before each row's ``_block``, and the total weight.

    Collects one value per block to the driver.
    """
    weights = dict(blocks.groupBy("_block").sum(weight_col).collect())
    offsets = list(
        accumulate(
            (weights.get(block, 0) for block in range(max(weights, default=0) + 1)),
            initial=0,
        )
    )
    return (
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_block]"),
        offsets[-1],
    )


def with_running_totals(
    rows: DataFrame, order_by: Sequence[str], **weights: str
) -> tuple[DataFrame, dict[str, int]]:
    """Add a global exclusive prefix sum for each integer weight column, and also return the grand totals.

    Each task sums one range partition. The partitions are staged because recomputing would sample different bounds.
    """
    n_blocks = full_parallelism(rows.sparkSession)
    blocks = stage(
        rows.repartitionByRange(n_blocks, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
    window = (
        Window.partitionBy("_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    columns, totals = {}, {}
    for name, weight_col in weights.items():
        block_offset, totals[name] = block_starts(blocks, weight_col)
        columns[name] = block_offset + F.sum(weight_col).over(window) - col(weight_col)
    return (
        blocks.repartitionById(n_blocks, "_block").withColumns(columns).drop("_block"),
        totals,
    )
