"""Build the player summary from stored histories, partitioned and sorted for writing.

Joining the projections, joining the roster and sorting by name would each shuffle the wide rows. All three only need
rows with the same player name to be co-located, so the inputs are range-partitioned by name once and joined within
each partition.
"""

from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from blendrank.football import PLAYER_DATE_KEY, PLAYER_KEY, LEAGUES
from blendrank.functions.scoring import score
from blendrank.operators.joins import left_join_skewed
from blendrank.operators.partitions import SkewedKeys, full_parallelism
from blendrank.plans.dashboard import join_projections
from blendrank.plans.identity import with_roster_team, with_normalized_name

# A name is skewed if its row count on one date, or in the roster, exceeds the rows per task, clamped to these bounds.
MIN_CROWD_ROWS, MAX_CROWD_ROWS = 32, 1_000

_union = partial(DataFrame.unionByName, allowMissingColumns=True)


def summary_by_name(
    adp: DataFrame, projections: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return the rows of :func:`~blendrank.plans.dashboard.player_summary`, range-partitioned and sorted by name.

    ``roster`` is the output of :func:`~blendrank.plans.identity.roster_entries`; its extra columns are preserved. The
    added ``was_listed`` column is true if the player also has a row on an earlier date. Each input is read several times.
    """
    score_exprs = {
        f"{source}_projections_{league}": score(weights, suffix)
        for source, suffix in (("espn", "_espn"), ("vegas", "_dk"))
        for league, weights in LEAGUES.items()
        if f"{source}_projections_{league}" in projections.columns
    }
    # Scores compress poorly. If a row's stats reproduce them exactly, null them for the shuffle and recompute them after.
    scores_match = reduce(
        and_,
        (col(name).eqNullSafe(expr) for name, expr in score_exprs.items()),
        lit(True),
    )
    is_derived = col("is_derived")
    masked_scores = {name: when(~is_derived, col(name)) for name in score_exprs}
    summary = _join_in_range_partitions(
        adp,
        projections.withColumn("is_derived", scores_match).withColumns(masked_scores),
        roster,
    )
    restored_scores = {
        name: when(is_derived, expr).otherwise(col(name))
        for name, expr in score_exprs.items()
    }
    return summary.withColumns(restored_scores).drop("is_derived")


def _join_in_range_partitions(
    adp: DataFrame, projections: DataFrame, roster: DataFrame
) -> DataFrame:
    """Join the inputs within range partitions. Skewed names are pre-joined and salted with ``share`` to span partitions."""
    sides = {
        "listed": with_normalized_name(adp),
        "projected": with_normalized_name(projections),
        "entry": roster,
    }
    value_columns = {
        side: [name for name in df.columns if name not in PLAYER_DATE_KEY]
        for side, df in sides.items()
    }

    def pack_structs(df: DataFrame, *side_names: str) -> DataFrame:
        keys = [key for key in PLAYER_DATE_KEY if key in df.columns]
        return df.select(
            *keys, *(struct(*value_columns[side]).alias(side) for side in side_names)
        )

    skewed_names = _find_skewed_names(
        reduce(_union, sides.values()).select("player", "date")
    )
    non_skewed, skewed = zip(*map(skewed_names.split, sides.values()))
    combined = reduce(_union, map(pack_structs, non_skewed, sides)).withColumn(
        "share", lit(None).cast("int")
    )
    if skewed_names:
        prejoined = left_join_skewed(
            with_roster_team(join_projections(*skewed[:2])), skewed[2], PLAYER_KEY
        )
        combined = _union(
            combined,
            pack_structs(prejoined, *sides).withColumn(
                "share", F.hash("date", *sides, spark_partition_id())
            ),
        )

    # Put the variable-length name last so it does not shift other fields' offsets, which improves compression.
    partitioned = combined.select(
        "share", *sides, *reversed(PLAYER_DATE_KEY)
    ).repartitionByRange("player", "share")
    # The histories join each other on the original team value, and join the roster on the uppercased team.
    partitioned = with_roster_team(partitioned.withColumn("listed_team", col("team")))
    player_window = Window.partitionBy(*PLAYER_KEY, "share")
    date_window = Window.partitionBy(*PLAYER_KEY, "share", "date", "listed_team")
    collected = partitioned.withColumn(
        "projected", _collect_group_values("projected", date_window)
    ).filter("listed IS NOT NULL OR entry IS NOT NULL")
    first_listed_date = F.min(when(isnotnull("listed"), col("date"))).over(
        player_window
    )
    collected = collected.withColumns(
        {
            "entry": _collect_group_values("entry", player_window),
            "was_listed": col("date") > first_listed_date,
        }
    )
    joined = collected.filter("listed IS NOT NULL").selectExpr(
        "*", "listed.*", "inline_outer(projected)"
    )
    output_columns = [
        *adp.columns,
        *value_columns["projected"],
        *value_columns["entry"],
        "was_listed",
    ]
    return joined.selectExpr("*", "inline_outer(entry)").select(*output_columns)


def _collect_group_values(column: str, group: WindowSpec) -> Column:
    """Collect the values of ``column`` over the ``group`` window. A pre-joined row keeps only its own value."""
    is_prejoined = isnotnull("share")
    return when(is_prejoined, array(column)).otherwise(
        collect_list(when(~is_prejoined, col(column))).over(group)
    )


def _find_skewed_names(keys: DataFrame) -> SkewedKeys:
    n_rows = keys.count()
    threshold = min(
        max(n_rows // full_parallelism(keys.sparkSession), MIN_CROWD_ROWS),
        MAX_CROWD_ROWS,
    )
    candidates = SkewedKeys.suspected(keys, keys.columns, threshold, n_rows)
    if not candidates:
        return candidates
    key_counts = candidates.split(keys)[1].groupBy(*keys.columns).count()
    return SkewedKeys.among(
        key_counts.filter(col("count") > threshold), ["player"], more_than=0
    )
