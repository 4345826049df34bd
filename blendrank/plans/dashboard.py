"""Queries for the draft dashboard: two boards, the player summary, the player picker and the trend charts."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    isnotnull,
    sort_array,
    when,
)

from blendrank.football import PLAYER_DATE_KEY, PLAYER_KEY
from blendrank.operators.columns import select_columns
from blendrank.operators.joins import join_on, left_join_skewed, merge_join
from blendrank.operators.partitions import SkewedKeys
from blendrank.operators.ranking import with_ordinal
from blendrank.operators.reshape import first_per_key
from blendrank.operators.views import latest_snapshot
from blendrank.plans.identity import (
    filter_by_player,
    roster_entries,
    with_roster_team,
    with_normalized_name,
)
from blendrank.plans.projections import min_projection_pairs
from blendrank.sources.scratch import materialize

PROJECTIONS_BOARD = (*PLAYER_KEY, "espn_projections_l1", "vegas_projections_l1")
ADP_BOARD = (*PLAYER_KEY, "adp")
TREND_COLUMNS = ("player", "date", "adp", "overall_rank", "position_rank")
DIRECTORY_COLUMNS = ("gsis_id", *PLAYER_KEY, "date", "adp")
HISTORY_ORDER = ("date", "index")


def board(history: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the latest snapshot of a stored history, optionally limited to ``columns``."""
    return select_columns(latest_snapshot(history), columns or history.columns)


def join_projections(
    adp: DataFrame, projections: DataFrame, skewed_keys: SkewedKeys | None = None
) -> DataFrame:
    """Left join ADP rows to projections on normalized name, team, position and date.

    Pass ``skewed_keys`` if the projections are not materialized, since skew detection would compute the history twice.
    """
    return left_join_skewed(
        with_normalized_name(adp),
        with_normalized_name(projections),
        PLAYER_DATE_KEY,
        skewed_keys,
        merge_join,
    )


def join_roster(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Left join the roster on name, upper-cased team and position to add ``gsis_id``, one row per match."""
    return left_join_skewed(with_roster_team(df), roster_entries(roster), PLAYER_KEY)


def player_summary(
    adp: DataFrame,
    projections: DataFrame,
    roster: DataFrame,
    skewed_keys: SkewedKeys | None = None,
) -> DataFrame:
    """Enrich the ADP history with projections and roster ids. All ADP rows are kept; duplicate join keys fan out."""
    return join_roster(join_projections(adp, projections, skewed_keys), roster)


def player_trend(
    adp: DataFrame,
    projections: DataFrame,
    roster: DataFrame,
    player: str,
    skewed_keys: SkewedKeys | None = None,
) -> DataFrame:
    """Return a player's summary rows as a time series numbered from 1. ``player`` is a name without periods."""
    inputs = (
        filter_by_player(adp, player),
        filter_by_player(projections, player).select(*PLAYER_DATE_KEY),
        filter_by_player(roster, player, "display_name"),
    )
    chart_points = materialize(
        player_summary(*inputs, skewed_keys).select("index", *TREND_COLUMNS)
    )
    return with_point_number(chart_points).select("point_no", *TREND_COLUMNS)


def with_point_number(df: DataFrame) -> DataFrame:
    """Add ``point_no``, a 1-based row number per player, ordered by date and then list order."""
    numbered = with_ordinal(
        df, "point_no", ["player"], HISTORY_ORDER, block=col("date")
    )
    return numbered.withColumn("point_no", col("point_no") + 1)


def player_directory(adp: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the first summary row for each roster id. Players without an id share one entry.

    Joining projections does not change which ADP rows appear, and an id's first row is also the first for some name,
    team and position. Joining the roster to only those rows therefore avoids building the full summary.
    """
    adp_rows = with_normalized_name(adp).select(*PLAYER_KEY, *HISTORY_ORDER, "adp")
    return first_list_rows(adp_rows, roster_entries(roster)).select(*DIRECTORY_COLUMNS)


def first_summary_rows(
    adp: DataFrame, unpaired: DataFrame, roster: DataFrame
) -> DataFrame:
    """Like :func:`player_directory`, but with all summary columns, using the minimum projection for each ADP row.

    Projections are looked up only for these first rows, without materializing all projection pairs.
    """
    adp_rows = with_normalized_name(adp).withColumn("listed_team", col("team"))
    with_ids = first_list_rows(adp_rows, roster_entries(roster))
    first_rows = materialize(
        with_ids.withColumn("team", col("listed_team")).drop("listed_team")
    )
    normalized = with_normalized_name(unpaired.withColumn("spelling", col("player")))
    matched = join_on(
        normalized,
        first_rows.select(*PLAYER_DATE_KEY).distinct(),
        PLAYER_DATE_KEY,
        "semi",
    )
    min_pairs = min_projection_pairs(
        matched.withColumn("player", col("spelling")).drop("spelling")
    )
    joined = join_on(
        first_rows,
        first_per_key(with_normalized_name(min_pairs), PLAYER_DATE_KEY, []),
        PLAYER_DATE_KEY,
        "left",
    )
    return with_roster_team(joined).select(*joined.drop("gsis_id").columns, "gsis_id")


def first_list_rows(adp_rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Join ADP rows to roster entries and keep the first row per ``gsis_id``. Names must already be normalized."""
    first_rows = first_per_key(with_roster_team(adp_rows), PLAYER_KEY, HISTORY_ORDER)
    # Both joins have unique keys on the right side, so a skewed key (a name with many ids) can be split across tasks.
    unmatched = join_on(
        first_rows, entries.select(*PLAYER_KEY).distinct(), PLAYER_KEY, "anti"
    )
    with_ids = join_on(entries, first_rows, PLAYER_KEY).unionByName(
        unmatched, allowMissingColumns=True
    )
    return first_per_key(with_ids, ["gsis_id"], HISTORY_ORDER).select(
        *adp_rows.columns, "gsis_id"
    )


def lookup_player_ids(
    directory: DataFrame, players: Collection[str] | None = None
) -> DataFrame:
    """Return sorted, comma-separated roster ids per name in the directory, optionally limited to ``players``."""
    filtered = directory.filter(
        isnotnull("player") if players is None else col("player").isin(*players)
    )
    ids = array_join(sort_array(collect_list("gsis_id")), ",")
    n_ids = count("gsis_id")
    return filtered.groupBy("player").agg(
        n_ids.alias("n_ids"), when(n_ids > 0, ids).alias("gsis_ids")
    )
