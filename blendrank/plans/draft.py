"""The draft sheet (one row per player) and the draft-day views derived from it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    grouping_id,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from blendrank.football import PLAYER_KEY, LEAGUES, Weights
from blendrank.functions.numbers import round_for_comparison
from blendrank.functions.text import normalize_name
from blendrank.operators.joins import join_on
from blendrank.operators.kmeans import kmeans_1d
from blendrank.operators.neighbours import nearest_neighbours
from blendrank.operators.partitions import estimate_max_group_size
from blendrank.operators.ranking import with_ranks
from blendrank.operators.reshape import last_per_key, stack, top_per_key
from blendrank.operators.views import latest_snapshot
from blendrank.plans.identity import with_roster_team
from blendrank.plans.projections import filter_complete_baseline
from blendrank.sources.scratch import materialize


def draft_sheet(
    projections: DataFrame, adp: DataFrame, extras: Sequence[Column] = ()
) -> DataFrame:
    """Build one row per player, team and position from one snapshot of each history.

    Points are the player's maximum score, blended where possible. ``adp`` is their minimum ADP, joined on names
    with periods removed. ``extras`` are additional aggregates over the player's projections.
    """

    def max_points(league: str) -> Column:
        blended = f"vegas_projections_{league}"
        baseline = f"espn_projections_{league}"
        # In the history, a single null blended score makes all of the player's baseline scores candidates.
        # This formulation gives the same result for unpaired projections.
        fallback = when(bool_or(isnull(blended)), F.max(baseline))
        return round_for_comparison(greatest(F.max(blended), fallback)).alias(
            f"points_{league}"
        )

    scored = (
        projections.filter(isnotnull("player"))
        .groupBy(*PLAYER_KEY)
        .agg(
            *map(max_points, LEAGUES),
            (count("vegas_projections_l1") > 0).alias("blended"),
            *extras,
        )
        .filter(isnotnull("points_l1"))
    )
    name = normalize_name("player").alias("name")
    min_adp = adp.groupBy(name, "team", "position").agg(F.min("adp").alias("adp"))
    return join_on(
        scored.select("*", name), min_adp, ["name", "team", "position"], "left"
    ).drop("name")


def draft_value_gap(sheet: DataFrame) -> DataFrame:
    """Compute each drafted player's ADP rank minus points rank per league and position. Positive means undervalued."""
    drafted = materialize(sheet.dropna(subset=["adp", "position"]))
    points_cols = {league: {"points": f"points_{league}"} for league in LEAGUES}
    group_keys = ["league", "position"]
    max_group_rows = estimate_max_group_size(drafted, ["position"])
    ranked = stack(drafted, [*PLAYER_KEY, "adp"], "league", points_cols)
    for column, descending in (("adp", False), ("points", True)):
        ranked = with_ranks(
            ranked,
            column,
            {f"{column}_rank": []},
            group_keys,
            descending,
            max_group_rows=max_group_rows,
        )
    gap = (col("adp_rank") - col("points_rank")).alias("gap")
    return ranked.select(
        "league", *PLAYER_KEY, "points", "adp", "points_rank", "adp_rank", gap
    )


def best_available_by_pick(
    sheet: DataFrame, picks: int = 150, choices: int = 3
) -> DataFrame:
    """Return the top players expected to be available, based on ADP, for each pick and position.

    Only the top ``choices`` players per position and last available pick can be selected, so the rest are pruned
    before exploding to the earlier picks.
    """
    sort_order = [desc("points_l1"), "adp", "player", asc_nulls_last("team")]
    last_pick = floor(least("adp", lit(picks))).cast("int")
    draftable = sheet.filter(isnotnull("position") & (col("adp") >= 1)).withColumn(
        "last_pick", last_pick
    )
    candidates = top_per_key(
        draftable, ["position", "last_pick"], sort_order, choices, "choice"
    ).drop("choice")
    available = candidates.withColumn("pick", explode(sequence(lit(1), "last_pick")))
    best = top_per_key(available, ["pick", "position"], sort_order, choices, "choice")
    return best.select(
        "pick", "position", "choice", "player", "team", "points_l1", "adp"
    )


def cost_of_waiting(sheet: DataFrame, teams: int = 12, picks: int = 150) -> DataFrame:
    """Compute the points lost by deferring a position to the team's next pick, per snake draft pick and position.

    The pick order reverses each round. ``cost`` is null if no player at the position is expected to remain
    available, and a team's last pick produces no rows.
    """
    if teams < 1:
        raise ValueError("a draft needs at least one team")
    best = materialize(
        best_available_by_pick(sheet, picks, choices=1).drop("choice", "team", "adp")
    )
    picks_left_in_round = teams - 1 - (col("pick") - 1) % teams
    current_picks = best.withColumn(
        "next_pick", col("pick") + 2 * picks_left_in_round + 1
    ).filter(col("next_pick") <= picks)
    next_picks = best.withColumnsRenamed(
        {name: f"next_{name}" for name in ("pick", "player", "points_l1")}
    )
    cost = round_for_comparison(col("points_l1") - col("next_points_l1")).alias("cost")
    return current_picks.join(next_picks, ["next_pick", "position"], "left").select(
        "pick",
        "next_pick",
        "position",
        "player",
        "points_l1",
        "next_player",
        "next_points_l1",
        cost,
    )


def team_position_totals(sheet: DataFrame) -> DataFrame:
    """Sum projected points by team and position, with subtotals. ``level`` distinguishes subtotals from null keys."""
    level = lit(["team_position", "team", "position", "all"])[grouping_id().cast("int")]
    totals = (
        with_roster_team(sheet)
        .cube("team", "position")
        .agg(
            level.alias("level"),
            count("*").alias("n_players"),
            count_if("blended").alias("n_blended"),
            *(F.sum(f"points_{league}").alias(f"total_{league}") for league in LEAGUES),
            F.min("adp").alias("best_adp"),
        )
    )
    return totals.select("level", *(name for name in totals.columns if name != "level"))


def position_tiers(
    sheet: DataFrame, tiers: int = 6, max_iterations: int = 20
) -> DataFrame:
    """Cluster each position's players into tiers using k-means on ``points_l1``. Tier 1 is the best."""
    players = sheet.filter(isnotnull("position")).select(*PLAYER_KEY, "points_l1")
    clustered = kmeans_1d(players, "points_l1", "position", tiers, max_iterations)
    return clustered.withColumnsRenamed({"cluster": "tier", "centre": "tier_mean"})


def similar_players(
    baseline: DataFrame, n: int = 5, weights: Weights = LEAGUES["l1"]
) -> DataFrame:
    """Find the ``n`` nearest neighbours at the same position for each player in the latest baseline snapshot.

    Stats are scaled by their scoring weights, so that a touchdown outweighs a yard. The search is approximate; the
    distances are exact.
    """
    complete = filter_complete_baseline(
        latest_snapshot(baseline).dropna(subset=["player", "position"])
    )
    vector = array(
        *(col(stat) * float(abs(weight)) for stat, weight in weights.items())
    ).alias("vector")
    features = complete.select("player", "position", vector, "captured_at", "row_id")
    latest_features = last_per_key(features, ["player"], ["captured_at", "row_id"])
    neighbours = nearest_neighbours(
        latest_features, key="player", vector="vector", by="position", n=n
    )
    return neighbours.select("player", "place", "position", "neighbour", "distance")
