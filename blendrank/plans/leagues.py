"""Player scoring and ranking under per-league scoring rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from blendrank.concurrency import run_concurrently
from blendrank.football import PLAYER_KEY, STARTER_SLOTS, STATS
from blendrank.functions.numbers import round_for_comparison
from blendrank.functions.scoring import score
from blendrank.operators.columns import fill_missing, add_constant_columns
from blendrank.operators.joins import join_on
from blendrank.operators.ranking import value_rank_ranges, with_ranks
from blendrank.operators.reshape import stack
from blendrank.sources.scratch import materialize


def _stat_lines(unpaired: DataFrame) -> DataFrame:
    """Return blended stats for rows with a non-null player, falling back to the baseline if there is no blend.

    ``gaps`` is a bitmask of the null stats. In the projections history, a blend is joined to every baseline row of its
    player, which may supply those stats. Each such row is therefore also emitted as a ``filling`` row for each of the
    player's bitmasks that it covers, with only the masked stats kept and the rest set to 0.
    """
    stat_exprs = [f"coalesce({stat}_dk, {stat}_espn) AS {stat}" for stat in STATS]
    null_mask = " + ".join(
        f"if({stat} IS NULL, {1 << bit}, 0)" for bit, stat in enumerate(STATS)
    )
    has_blend = f"coalesce({', '.join(f'{stat}_dk' for stat in STATS)}) IS NOT NULL"
    rows = unpaired.selectExpr(
        *PLAYER_KEY, *stat_exprs, f"{null_mask} AS gaps", f"{has_blend} AS blended"
    )
    rows = materialize(
        rows.filter("player IS NOT NULL AND (blended OR gaps = 0)").drop("blended")
    )

    player_masks = (
        rows.filter("gaps > 0").selectExpr(*PLAYER_KEY, "gaps AS wanted").distinct()
    )
    fill_exprs = [
        f"if(bit_get(wanted, {bit}) = 1, {stat}, 0) AS {stat}"
        for bit, stat in enumerate(STATS)
    ]
    fill_candidates = join_on(rows, player_masks, PLAYER_KEY).filter(
        "gaps & wanted = 0"
    )
    fill_rows = fill_candidates.selectExpr(
        *PLAYER_KEY, *fill_exprs, "wanted AS gaps", "true AS filling"
    )
    return add_constant_columns(fill_missing(rows, STATS), filling=False).unionByName(
        fill_rows
    )


def league_points(
    unpaired: DataFrame, rules: DataFrame, leagues_per_shard: int = 1_000
) -> DataFrame:
    """Compute each player's maximum ``points`` per league from one snapshot of the unpaired projections.

    The rules are counted and grouped into shards of bounded size (usually one), and every player row is joined to
    every shard. Points are additive, so blends and fill rows can be maximized independently and then summed.
    """
    stat_lines, n_leagues = run_concurrently(
        rules.sparkSession, lambda: _stat_lines(unpaired), rules.count
    )
    n_shards = n_leagues // leagues_per_shard + 1
    weights = {stat: f"w_{stat}" for stat in STATS}
    shard = pmod(F.hash("league_id"), lit(n_shards)).alias("shard")
    shards = rules.groupBy(shard).agg(
        collect_list(struct("league_id", *weights.values())).alias("leagues")
    )
    players = stat_lines.withColumn(
        "shard", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    joined = players.join(broadcast(shards) if n_shards == 1 else shards, "shard")
    scored = joined.selectExpr(*stat_lines.columns, "inline(leagues)").withColumn(
        "points", score(weights)
    )
    max_points = "max(points) FILTER (WHERE NOT filling) + if(gaps = 0, 0, max(points) FILTER (WHERE filling)) AS points"
    complete = (
        scored.groupBy("league_id", *PLAYER_KEY, "gaps")
        .agg(expr(max_points))
        .filter(isnotnull("points"))
    )
    return complete.groupBy("league_id", *PLAYER_KEY).agg(
        round_for_comparison(F.max("points")).alias("points")
    )


def score_all_leagues(unpaired: DataFrame, rules: DataFrame) -> DataFrame:
    """Return :func:`league_points` with each player's overall and position rank in each league."""
    ranks = {"overall_rank": [], "position_rank": ["position"]}
    points = materialize(league_points(unpaired, rules))
    return with_ranks(points, "points", ranks, by=["league_id"], descending=True)


def value_over_replacement(unpaired: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute each player's points above the best non-starter at their position, ranked across positions.

    If a league would start every player at a position, the lowest-ranked one sets the replacement level.
    """
    group_keys = ["league_id", "position"]
    points = materialize(
        league_points(unpaired.filter(col("position").isin(*STARTER_SLOTS)), rules)
    )
    slots = {position: {"slots": column} for position, column in STARTER_SLOTS.items()}
    n_started = greatest(col("teams").cast("long") * col("slots"), lit(0)).alias(
        "n_started"
    )
    starter_counts = stack(rules, ["league_id", "teams"], "position", slots).select(
        *group_keys, n_started
    )
    replacement_rank = least(col("n_started") + 1, "n_places")
    replacements = (
        value_rank_ranges(points, "points", group_keys, descending=True)
        .join(starter_counts, group_keys)
        .filter(replacement_rank.between(col("first_place"), col("last_place")))
        .select(*group_keys, col("points").alias("replacement_points"))
    )
    surplus = round_for_comparison(col("points") - col("replacement_points"))
    with_surplus = join_on(points, materialize(replacements), group_keys).withColumn(
        "surplus", surplus
    )
    return with_ranks(
        with_surplus, "surplus", {"surplus_rank": []}, by=["league_id"], descending=True
    )
