"""Exact ranks and row numbers, computed without sorting a large group in a single task.

Group sizes are counted first, and plain window functions are used only if every group is small. Otherwise ranks are
derived from the counts of the distinct values. If there are also too many distinct values, or row numbers are
needed, the sorted group is split into contiguous ranges. Each range is counted and numbered independently, and a
cumulative sum of the range sizes gives each range's offset.

Pass ``max_group_rows`` to skip the initial count when an upper bound on the group size is known.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from blendrank.functions.quoting import quoted, quote_columns
from blendrank.operators.joins import join_on
from blendrank.operators.partitions import full_parallelism, estimate_max_group_size
from blendrank.sources.scratch import materialize

Scopes = Mapping[str, Sequence[str]]

# Maximum number of rows, or distinct values, per group to sort in a single task.
MAX_WINDOW_ROWS = 200_000

# Rank tables compress so well that a byte threshold alone would let an oversized one be broadcast.
_MAX_BROADCAST_VALUES = 500_000

# Windows are hash-partitioned, so the load is only balanced if each task gets several buckets.
_BUCKETS_PER_TASK = 4

# The low bits of monotonically_increasing_id hold the row offset within the partition.
_ROW_OFFSET_MASK = (1 << 33) - 1


def with_ranks(
    rows: DataFrame,
    value: str,
    scopes: Scopes,
    by: Sequence[str] = (),
    descending: bool = False,
    ties: Literal["mean", "first"] = "mean",
    max_group_rows: int | None = None,
) -> DataFrame:
    """Rank a numeric column within ``by``. Ties get their mean rank (1, 2.5, 2.5, 4) or first rank (1, 2, 2, 4).

    ``scopes`` maps each output column to its additional grouping columns, for example
    ``{"overall_rank": [], "position_rank": ["position"]}``. A null or NaN value, or a null in an additional grouping
    column, gives a null rank. Nulls in ``by`` form their own group. ``rows`` is read more than once.
    """
    conflicting_cols = [name for name in scopes if name in rows.columns]
    if conflicting_cols:
        raise ValueError(f"the rows already have {', '.join(conflicting_cols)}")
    value_expr = f"nanvl({quoted(value)}, NULL)"

    def build_rank(name: str, min_rank: str, max_rank: str) -> Column:
        is_rankable = " AND ".join(
            f"{expr} IS NOT NULL" for expr in (value_expr, *map(quoted, scopes[name]))
        )
        rank_expr = {
            "mean": f"({min_rank} + {max_rank}) / 2",
            "first": f"DOUBLE({min_rank})",
        }[ties]
        return F.expr(f"if({is_rankable}, {rank_expr}, NULL)")

    def rank_over_window(name: str) -> Column:
        group_keys = quote_columns([*by, *scopes[name]])
        window = f"({group_keys and 'PARTITION BY'} {group_keys} ORDER BY {value_expr} {'DESC' if descending else 'ASC'} NULLS LAST)"
        return build_rank(name, f"rank() OVER {window}", f"count(*) OVER {window}")

    def rank_from_counts(name: str) -> Column:
        n_before = quoted(f"_before_{name}")
        n_tied = quoted(f"_tied_{name}")
        return build_rank(name, f"{n_before} + 1", f"{n_before} + {n_tied}").alias(name)

    if _fits_single_window(rows, by, max_group_rows):
        ranked = rows.withColumns(
            {
                name: rank_over_window(name)
                for name in _sort_scopes_coarsest_first(scopes)
            }
        )
        return ranked.selectExpr(*map(quoted, [*rows.columns, *scopes]))
    # With few distinct values, Spark broadcasts the rank lookup table and the input rows are not shuffled.
    join_keys = [*_finest_grouping_keys(by, scopes), value]
    rank_lookup = _cumulative_value_counts(rows, value, by, scopes, descending).select(
        *join_keys, *map(rank_from_counts, scopes)
    )
    return join_on(rows, rank_lookup, join_keys, "left")


def value_rank_ranges(
    rows: DataFrame, value: str, by: Sequence[str], descending: bool = False
) -> DataFrame:
    """Return the range of 1-based sorted positions that each distinct non-null value occupies in its group.

    The columns are ``by``, ``value``, ``first_place``, ``last_place`` and ``n_places``, the group's non-null count.
    Filter the result to get exact medians or n-th best values.
    """
    n_before = col("_before_group")
    n_tied = col("_tied_group")
    return _cumulative_value_counts(rows, value, by, {"group": []}, descending).select(
        *by,
        value,
        (n_before + 1).alias("first_place"),
        (n_before + n_tied).alias("last_place"),
        "n_places",
    )


def _fits_single_window(
    rows: DataFrame, by: Sequence[str], max_group_rows: int | None = None
) -> bool:
    return (
        estimate_max_group_size(rows, by) if max_group_rows is None else max_group_rows
    ) <= MAX_WINDOW_ROWS


def _finest_grouping_keys(by: Sequence[str], scopes: Scopes) -> list[str]:
    return list(
        dict.fromkeys(
            [*by, *(column for columns in scopes.values() for column in columns)]
        )
    )


def _sort_scopes_coarsest_first(scopes: Scopes) -> list[str]:
    """Order the scope names so that windows over finer scopes reuse the coarsest scope's shuffle."""
    return sorted(scopes, key=lambda name: len(scopes[name]))


def _cumulative_value_counts(
    rows: DataFrame, value: str, by: Sequence[str], scopes: Scopes, descending: bool
) -> DataFrame:
    """Return each group's distinct values with their :func:`_running_counts`."""
    group_keys = _finest_grouping_keys(by, scopes)
    # Partial aggregation collapses ties before the shuffle, so even a dominant value becomes a single row.
    value_counts = materialize(
        rows.dropna(subset=value)
        .groupBy(*group_keys, value)
        .agg(count("*").alias("_n"))
    )
    n_values = value_counts.count()

    with_sort_key = value_counts.withColumn(
        "_order", -col(value) if descending else col(value)
    )
    if n_values <= MAX_WINDOW_ROWS or _fits_single_window(value_counts, by):
        running_counts = _running_counts(with_sort_key, by, scopes)
    else:
        running_counts = _running_counts_bucketed(with_sort_key, by, scopes)
    return (
        running_counts
        if n_values <= _MAX_BROADCAST_VALUES
        else running_counts.hint("merge")
    )


def _running_counts(
    value_counts: DataFrame, by: Sequence[str], scopes: Scopes
) -> DataFrame:
    """Add the group total ``n_places`` and, per scope, ``_before_`` and ``_tied_`` row counts for each ``_order``."""
    n_rows = F.sum("_n")
    count_cols = {"n_places": n_rows.over(Window.partitionBy(*by))}
    for name in _sort_scopes_coarsest_first(scopes):
        window = Window.partitionBy(*by, *scopes[name]).orderBy("_order")
        is_finest = {*by, *scopes[name]} == set(_finest_grouping_keys(by, scopes))
        n_tied = (
            col("_n")
            if is_finest
            else n_rows.over(window.rangeBetween(Window.currentRow, Window.currentRow))
        )
        count_cols |= {
            f"_before_{name}": n_rows.over(window) - n_tied,
            f"_tied_{name}": n_tied,
        }
    return value_counts.withColumns(count_cols)


def _running_counts_bucketed(
    value_counts: DataFrame, by: Sequence[str], scopes: Scopes
) -> DataFrame:
    """Compute :func:`_running_counts` with a separate window partition for each range bucket of values.

    Bucket boundaries are sampled, so buckets are evenly sized regardless of the value distribution.
    """
    partitioned = value_counts.repartitionByRange(
        _BUCKETS_PER_TASK * full_parallelism(value_counts.sparkSession), *by, "_order"
    )
    bucketed = materialize(partitioned.withColumn("_band", spark_partition_id()))
    bucket_keys = [*_finest_grouping_keys(by, scopes), "_band"]
    sizes = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum("_n").alias("_n"))
        .withColumn("_order", col("_band"))
    )
    offsets = _running_counts(sizes, by, scopes).select(
        *bucket_keys,
        "n_places",
        *(col(f"_before_{name}").alias(f"_start_{name}") for name in scopes),
    )
    local_counts = _running_counts(bucketed, [*by, "_band"], scopes).drop("n_places")
    global_count_cols = {
        f"_before_{name}": col(f"_start_{name}") + col(f"_before_{name}")
        for name in scopes
    }
    return join_on(local_counts, offsets, bucket_keys).withColumns(global_count_cols)


def with_ordinal(
    rows: DataFrame,
    name: str,
    by: Sequence[str],
    order_by: Sequence[str],
    block: Column | None = None,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Add a 0-based row number within each group, in ascending order. Tied rows get consecutive numbers.

    ``block`` is an expression that cheaply splits large groups, such as into page number ranges. It must be
    non-decreasing in the sort order and is used only if every block is small. Otherwise the rows are
    range-partitioned on sampled boundaries, which requires materializing them but can also split runs of tied rows.
    """

    def row_index_within(*group_keys: str) -> Column:
        return (
            row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by)) - 1
        ).cast("long")

    if _fits_single_window(rows, by, max_group_rows):
        return rows.withColumn(name, row_index_within(*by))
    numbered = None
    if block is not None:
        with_blocks = rows.withColumn("_block", block)
        offsets = _block_offsets(with_blocks, by)
        if offsets.filter(col("_size") > MAX_WINDOW_ROWS).isEmpty():
            numbered = with_blocks.withColumn("_place", row_index_within(*by, "_block"))
    if numbered is None:
        numbered = _number_in_sampled_ranges(rows, [*by, *order_by])
        offsets = _block_offsets(numbered, by, first_place=F.min("_place"))
    joined = join_on(numbered, offsets, [*by, "_block"])
    return joined.select(*rows.columns, (col("_start") + col("_place")).alias(name))


def _number_in_sampled_ranges(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # The source partition ID splits tied rows and, unlike a random salt, is stable across task retries.
    partitioned = rows.withColumn("_source", spark_partition_id()).repartitionByRange(
        *order_by, "_source"
    )
    ordered = partitioned.drop("_source").sortWithinPartitions(*order_by)
    row_offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    # Materialize, because re-evaluating the plan would sample different range boundaries.
    return materialize(
        ordered.withColumns({"_block": spark_partition_id(), "_place": row_offset})
    )


def _block_offsets(
    rows: DataFrame, by: Sequence[str], first_place: Column | int = 0
) -> DataFrame:
    """Return, per group and block, the ``_size`` and the ``_start`` offset from block-local to group row numbers."""
    sizes = rows.groupBy(*by, "_block").agg(
        count("*").alias("_size"), lit(first_place).alias("_first")
    )
    n_before = F.sum("_size").over(Window.partitionBy(*by).orderBy("_block")) - col(
        "_size"
    )
    return materialize(
        sizes.select(*by, "_block", "_size", (n_before - col("_first")).alias("_start"))
    )
