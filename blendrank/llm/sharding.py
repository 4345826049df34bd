"""Shard rows along a Hilbert curve over several columns, so that a filter on any of them skips most files.

Each column is quantised by rank, which spreads skewed and categorical values across its whole axis. Rows are sorted by
the Hilbert index of their cell and split into contiguous ranges of equal weight. Only built-in Spark functions are
used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    get,
    greatest,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from blendrank.functions.quoting import quoted
from blendrank.llm.frames import with_running_totals, workspace

# Capped because one boundary per cell and one count per shard are collected to the driver.
MAX_BITS = 12
MAX_SHARDS = 1_000_000


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    id_column: str = "doc_id",
    weight: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add each row's ``curve_index``, zero-based ``shard`` and ``slot`` within the shard (consecutive from 0).

    Shard row counts differ by at most one. If ``weight`` names an integer column, each shard's total weight instead
    differs from the mean by less than the maximum row weight; null weights and weights below 1 count as 1. Each
    dimension is quantised into ``2 ** bits`` cells, with nulls in the first. Rows within a cell are ordered by
    ``id_column``, nulls first, so a skewed cell is split across tasks and shards like any other range. Duplicate rows
    get adjacent positions. All input columns are preserved, except those overwritten by the three new ones. Some
    shards are empty if there are too few rows.
    """
    if not dimensions or not 1 <= bits <= MAX_BITS or bits * len(dimensions) > 63:
        raise ValueError(
            f"each of at least one dimension takes 1 to {MAX_BITS} bits, and all together at most 63"
        )
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be 1 to {MAX_SHARDS}")
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    passthrough_columns = df.drop("curve_index", "shard", "slot").columns
    with workspace() as materialize:
        cells = df.select(
            struct(*map(quoted, passthrough_columns)).alias("row"),
            col(quoted(id_column)).alias("id"),
            lit(1).alias("one"),
            greatest(col(quoted(weight)) if weight else lit(1), lit(1))
            .cast("long")
            .alias("weight"),
            *(
                _quantile_cell(df, dimension, bits).alias(axis)
                for dimension, axis in zip(dimensions, axes)
            ),
        )
        indexed = with_curve_index(cells, axes, bits)
        ordered, totals = with_running_totals(
            indexed, ["curve_index", "id"], place="one", before="weight"
        )
        shard = F.expr(
            f"INT(CAST(before AS DECIMAL(20)) * {n_shards} DIV {max(totals['before'], 1)})"
        )
        sharded = materialize(
            ordered.select("row", "curve_index", shard.alias("shard"), "place")
        )
    shard_offsets = broadcast(
        sharded.groupBy("shard").agg(F.min("place").alias("first"))
    )
    return sharded.join(shard_offsets, "shard").selectExpr(
        "row.*", "curve_index", "shard", "place - first AS slot"
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write Parquet partitioned by shard and sorted by slot, so that file and row group statistics can prune scans."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return ``min_<dimension>`` and ``max_<dimension>`` per shard, so that filters can skip non-overlapping shards."""
    aggregates = {"min": F.min, "max": F.max}
    bounds = (
        agg(quoted(name)).alias(f"{prefix}_{name}")
        for name in dimensions
        for prefix, agg in aggregates.items()
    )
    return sharded.groupBy("shard").agg(*bounds)


def _quantile_cell(df: DataFrame, dimension: str, bits: int) -> Column:
    """Map each value of ``dimension`` to the quantile cell that contains its midrank."""
    value = col(quoted(dimension))
    n_cells = 1 << bits
    counts = (
        df.select(value.alias("value"))
        .filter("value IS NOT NULL")
        .groupBy("value")
        .count()
    )
    ranked, totals = with_running_totals(counts, ["value"], before="count")
    cell = F.expr(
        f"(2 * before + count) * {n_cells} DIV {2 * max(totals['before'], 1)}"
    )
    bounds = []
    for cell_index, min_value in sorted(
        ranked.groupBy(cell).agg(F.min("value")).collect()
    ):
        bounds += [min_value] * (cell_index + 1 - len(bounds))
    lower_bounds = lit(bounds).cast(ArrayType(counts.schema["value"].dataType))
    # Binary search for the last cell whose lower bound is at most the row's value.
    return aggregate(
        lit([1 << bit for bit in reversed(range(bits))]),
        lit(0),
        lambda index, step: when(
            get(lower_bounds, index + step) <= value, index + step
        ).otherwise(index),
    )


def with_curve_index(cells: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace integer coordinates of ``bits`` bits with ``curve_index``, their index on the Hilbert curve.

    Based on Skilling, "Programming the Hilbert Curve" (2004): undo each level's reflections and exchanges, interleave
    the bits and decode the Gray code. Each step is a separate projection, which keeps the generated code size linear.
    """
    axes, first_axis = list(axes), axes[0]
    for bit in reversed(range(1, bits)):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = f"bit_get({axis}, {bit}) = 1"
            swap_mask = f"(({first_axis} ^ {axis}) & {low_mask})"
            updates = {axis: f"{axis} ^ if({is_set}, 0, {swap_mask})"}
            updates[first_axis] = (
                f"{first_axis} ^ if({is_set}, {low_mask}, {swap_mask})"
            )
            cells = cells.withColumns(
                {name: F.expr(expr) for name, expr in updates.items()}
            )
    interleaved = " | ".join(
        f"shiftleft(BIGINT(bit_get({axis}, {bit})), {bit * len(axes) + offset})"
        for bit in range(bits)
        for offset, axis in enumerate(reversed(axes))
    )
    cells = cells.withColumn("curve_index", F.expr(interleaved)).drop(*axes)
    for power in range((bits * len(axes) - 1).bit_length()):
        cells = cells.withColumn(
            "curve_index",
            F.expr(f"curve_index ^ shiftright(curve_index, {1 << power})"),
        )
    return cells
