"""Null-safe equi-joins, so that a record such as a player with no team still matches.

No broadcast hints are used, because every input grows with the data. Spark broadcasts a side whose measured size is
below its threshold, and otherwise uses a sort-merge join, with adaptive query execution (AQE) splitting skewed keys.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from blendrank.concurrency import run_concurrently
from blendrank.functions.quoting import quoted, quote_columns
from blendrank.operators.columns import add_suffix, add_constant_columns
from blendrank.operators.partitions import SkewedKeys, repartition_for_fanout, salt
from blendrank.sources.scratch import materialize

# Approximate maximum rows per side in one tile (a pair of left and right salt buckets) of a skewed key.
TILE_ROWS = 1_000


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join on shared column names or a left-to-right name mapping, keeping only the left side's join keys."""
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how!r} join cannot keep only the left side's keys")
    key_map = dict(on) if isinstance(on, Mapping) else {key: key for key in on}
    aliases = {key: f"_right_{key}" for key in key_map.values()}
    conditions = [
        f"{quoted(key)} <=> {quoted(aliases[right_key])}"
        for key, right_key in key_map.items()
    ]
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if len(key_map) > 1 and all(
        left_types[key] == right_types[right_key] for key, right_key in key_map.items()
    ):
        # Logically redundant, but as a sort-merge join's leading sort key the hash avoids most string comparisons.
        right_keys = quote_columns(aliases[right_key] for right_key in key_map.values())
        conditions.insert(
            0, f"xxhash64({quote_columns(key_map)}) = xxhash64({right_keys})"
        )
    return left.join(
        right.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())


def merge_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`join_on` as a sort-merge join of two large inputs.

    History tables compress so well that Spark would otherwise underestimate their size and broadcast them.
    """
    return join_on(left, right.hint("merge"), on, how)


def left_join_by_hash(
    left: DataFrame, right: DataFrame, on: Sequence[str], hash_col: str
) -> DataFrame:
    """Like a left :func:`merge_join`, but partition the result by the join key hash, added as ``hash_col``.

    A later window or aggregation whose keys include that column needs no shuffle. The trade-off is that it prevents
    AQE from splitting skewed keys, so the caller must filter them out first.
    """
    if any(left.schema[key].dataType != right.schema[key].dataType for key in on):
        raise ValueError(f"the types of {list(on)} differ between the two sides")
    aliases = {key: f"_right_{key}" for key in on}
    # Hashes do not compress, so recompute them where needed instead of shuffling them.
    key_hash = f"xxhash64({quote_columns(on)})"
    # Wrapping the key comparisons in least() keeps the keys out of the partitioning.
    key_conditions = ", ".join(
        f"{quoted(key)} <=> {quoted(aliases[key])}" for key in on
    )
    condition = expr(
        f"{key_hash} = xxhash64({quote_columns(aliases.values())}) AND least(true, {key_conditions})"
    )
    joined = left.join(
        right.withColumnsRenamed(aliases).hint("merge"), condition, "left"
    ).drop(*aliases.values())
    return joined.withColumn(hash_col, expr(key_hash))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run :func:`join_on` with salting to handle heavy skew in ``rows``, regardless of session configuration.

    A salt derived from ``spread_by`` distributes each key's rows across all tasks. The key's few ``lookup`` rows are
    replicated only for the salt values that occur. ``rows`` is read twice.
    """
    salted = rows.withColumn("_salt", salt(rows.sparkSession, *spread_by))
    join_keys = [*on, "_salt"]
    return join_on(
        salted,
        join_on(salted.select(*join_keys).distinct(), lookup, on),
        join_keys,
        how,
    ).drop("_salt")


def suffix_shared(
    left: DataFrame, right: DataFrame, on: Sequence[str], suffixes: tuple[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Return both sides with their respective suffix added to the non-key columns they share."""
    shared_cols = [
        name for name in left.columns if name in right.columns and name not in on
    ]
    return add_suffix(left, shared_cols, suffixes[0]), add_suffix(
        right, shared_cols, suffixes[1]
    )


def join_suffixed(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    suffixes: tuple[str, str],
) -> DataFrame:
    """Run :func:`merge_join`, disambiguating shared non-key columns with one suffix per side."""
    return merge_join(*suffix_shared(left, right, on, suffixes), on, how)


def left_join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    crowds: SkewedKeys | None = None,
    plain_join: Callable[..., DataFrame] = join_on,
) -> DataFrame:
    """Left join against an arbitrarily skewed right side. Join key types must match on both sides.

    AQE never splits the right side of a left join, and cannot detect that a few megabytes of input may fan out to
    terabytes. The right side's skewed keys are therefore detected, unless supplied in ``crowds``, and joined with
    grid salting. All other keys go through ``plain_join``.
    """
    if any(left.schema[key].dataType != right.schema[key].dataType for key in on):
        raise ValueError(f"the types of {list(on)} differ between the two sides")
    if crowds is None:
        crowds = SkewedKeys.among(right, on, more_than=TILE_ROWS)
    if not crowds:
        return plain_join(left, right, on, how="left")
    non_skewed, skewed = zip(crowds.split(left), crowds.split(right))
    return plain_join(*non_skewed, on, how="left").unionByName(
        left_join_grid_salted(*skewed, on)
    )


def left_join_grid_salted(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join with both sides salted, splitting each key's row pairs into a grid of tiles.

    Each row is assigned to one salt bucket on its own side and replicated across the other side's buckets.
    """
    left, right = run_concurrently(
        left.sparkSession, partial(materialize, left), partial(materialize, right)
    )
    keys = add_constant_columns(left.select(*on), _is_left=True).union(
        add_constant_columns(right.select(*on), _is_left=False)
    )
    grids = keys.groupBy(*on).agg(
        expr(f"1 + count_if(_is_left) DIV {TILE_ROWS} AS _n_left"),
        expr(f"1 + count_if(NOT _is_left) DIV {TILE_ROWS} AS _n_right"),
    )
    grids = materialize(grids.withColumn("_grid", monotonically_increasing_id()))
    tile_keys = ["_left", "_right", "_grid"]

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        # Row IDs follow the read order of the materialized table, so a retried task assigns the same salts.
        numbered = join_on(
            rows.withColumn("_row", monotonically_increasing_id()), grids, on
        )
        salt_exprs = [
            f"pmod(xxhash64(_row), _n{side}) AS {side}",
            f"explode(sequence(0L, _n{other_side} - 1)) AS {other_side}",
        ]
        return repartition_for_fanout(
            numbered.selectExpr(
                *map(quoted, rows.columns), *salt_exprs, "_grid", "_n_right"
            ),
            *tile_keys,
        )

    salted_right = add_constant_columns(
        assign_tiles(right, "_right", "_left").drop(*on, "_n_right"), _met=True
    )
    joined = assign_tiles(left, "_left", "_right").join(
        salted_right.hint("merge"), tile_keys, "left"
    )
    # A left row replicated to several tiles always matches in at least one, so drop its unmatched copies.
    return joined.filter("_met OR _n_right = 1").drop(*tile_keys, "_n_right", "_met")
