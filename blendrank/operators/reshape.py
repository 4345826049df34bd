"""Pivots, unions and deduplication by key. Partial aggregation before the shuffle keeps skewed keys cheap."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from blendrank.functions.quoting import literal, quoted, quote_columns
from blendrank.sources.quarantine import Quarantine
from blendrank.sources.scratch import materialize


def pivot_unique(
    rows: DataFrame,
    keys: Sequence[str],
    label_col: str,
    value_col: str,
    columns: Mapping[str, str],
    quarantine: Quarantine | None = None,
    strict: bool = False,
) -> DataFrame:
    """Pivot to one row per key, expecting one distinct value per cell. ``columns`` maps output names to labels.

    Duplicate values count once and nulls are ignored. A cell with conflicting values becomes null and is recorded in
    ``quarantine``, if given. With ``strict``, a conflict fails the job instead.
    """
    bound_aliases = [
        {"low": f"low_{i}", "high": f"high_{i}"} for i in range(len(columns))
    ]
    # A cell has exactly one distinct value when its min equals its max, which takes only one shuffle to check.
    agg_exprs = [
        expr(
            f"{agg_func}({quoted(value_col)}) FILTER (WHERE {quoted(label_col)} = {literal(label)}) AS {aliases[bound]}"
        )
        for label, aliases in zip(columns.values(), bound_aliases)
        for bound, agg_func in (("low", "min"), ("high", "max"))
    ]
    filtered = rows.filter(
        f"{quoted(label_col)} IN ({', '.join(map(literal, columns.values()))})"
    )
    bounds = filtered.groupBy(*keys).agg(*agg_exprs)
    has_conflict = expr(
        " OR ".join("{low} < {high}".format(**aliases) for aliases in bound_aliases)
    )
    if strict:
        error_message = concat(lit("conflicting values for "), to_json(struct(*keys)))
        bounds = bounds.filter(when(has_conflict, raise_error(error_message)).isNull())
    elif quarantine:
        bounds = materialize(bounds)
        candidate_cells = stack(
            bounds.filter(has_conflict),
            keys,
            label_col,
            dict(zip(columns.values(), bound_aliases)),
        )
        quarantine.add(
            "cell", candidate_cells, expr("if(low < high, 'conflicting values', NULL)")
        )
    value_exprs = [
        "if({low} = {high}, {low}, NULL) AS ".format(**aliases) + quoted(name)
        for name, aliases in zip(columns, bound_aliases)
    ]
    return bounds.selectExpr(*map(quoted, keys), *value_exprs)


def stack(
    rows: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    groups: Mapping[str | int, Mapping[str, str]],
) -> DataFrame:
    """Unpivot from wide to long format with multiple value columns.

    Each entry of ``groups`` produces one row per input row. Its key goes into ``label_col``, and its value maps
    output columns to source columns.
    """

    def build_struct(label: str | int, columns: Mapping[str, str]) -> str:
        fields = "".join(
            f", {quoted(source)} AS {quoted(target)}"
            for target, source in columns.items()
        )
        return f"struct({literal(label)} AS {quoted(label_col)}{fields})"

    return rows.selectExpr(
        *map(quoted, id_cols),
        f"inline(array({', '.join(starmap(build_struct, groups.items()))}))",
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ascending ``order_by`` order.

    Null keys are grouped together, null values sort first, and the remaining columns break ties.
    """
    return _one_per_key(rows, keys, order_by, "min")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row in the ordering used by :func:`first_per_key`."""
    return _one_per_key(rows, keys, order_by, "max")


def _one_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    # Spark uses sort-based aggregation for structs, and a leading hash key avoids most string comparisons.
    grouped = rows.groupBy(expr(f"xxhash64({quote_columns(keys)})"), *keys)
    deduplicated = grouped.agg(
        expr(f"{agg_func}(struct({quote_columns([*order_by, *other_cols])})) AS _row")
    )
    return deduplicated.selectExpr(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in rows.columns
        )
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``rank_col``.

    For a small ``n``, Spark limits each key to ``n`` rows per task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union all batches by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, batches)
