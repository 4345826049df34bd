"""Accuracy of the baseline projections, blended projections and ADP against actual season results."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    monotonically_increasing_id,
)

from blendrank.concurrency import run_concurrently
from blendrank.football import PLAYER_DATE_KEY, PLAYER_KEY, LEAGUES, STATS
from blendrank.functions.numbers import correlation, round_for_comparison
from blendrank.functions.scoring import score
from blendrank.operators.joins import join_on, left_join_skewed, salted_join
from blendrank.operators.partitions import estimate_max_group_size
from blendrank.operators.ranking import with_ranks
from blendrank.operators.reshape import stack
from blendrank.plans.identity import with_normalized_name
from blendrank.sources.scratch import materialize


def scored_results(results: DataFrame) -> DataFrame:
    """Compute ``actual_points`` under the first league's scoring for results that have all eight stats."""
    points = score(LEAGUES["l1"]).alias("actual_points")
    return results.dropna(subset=list(STATS)).select("result_id", *PLAYER_KEY, points)


def join_actual_points(unpaired: DataFrame, results: DataFrame) -> DataFrame:
    """Join both projected scores to each distinct season total of the player, with its frequency in ``n_results``.

    Skewed keys (players with many totals) use a tiled join; all other rows are salted across tasks.
    """
    totals = (
        scored_results(results)
        .filter(isnotnull("player"))
        .groupBy(*PLAYER_KEY, "actual_points")
    )
    row_id = monotonically_increasing_id().alias("_number")
    forecasts, actuals = run_concurrently(
        results.sparkSession,
        lambda: materialize(
            unpaired.select(
                *PLAYER_DATE_KEY, "espn_projections_l1", "vegas_projections_l1", row_id
            )
        ),
        lambda: materialize(totals.agg(count("*").alias("n_results"))),
    )
    joined = left_join_skewed(
        forecasts,
        actuals,
        PLAYER_KEY,
        plain_join=partial(salted_join, spread_by=["_number"]),
    )
    return joined.filter(isnotnull("n_results")).drop("_number")


def forecast_accuracy(unpaired: DataFrame, results: DataFrame) -> DataFrame:
    """Compute each forecast's mean absolute error and how often the blend was closer, per date and position.

    As in the history, every baseline score is paired with every blended score for the same player and date. Pairs
    are counted without being materialized: a baseline error's rank among all errors minus its rank among baseline
    errors is the number of blended scores with a smaller error.
    """
    forecast_cols = {
        False: {"points": "espn_projections_l1"},
        True: {"points": "vegas_projections_l1"},
    }
    group_keys = [*PLAYER_DATE_KEY, "actual_points", "n_results"]
    error = F.abs(col("points") - col("actual_points"))
    errors = (
        stack(
            join_actual_points(unpaired, results), group_keys, "is_blend", forecast_cols
        )
        .filter(isnotnull("points"))
        .select(
            *group_keys,
            "is_blend",
            error.alias("error"),
            round_for_comparison(error).alias("compared"),
        )
    )
    ranks = {"among_both": [], "among_own": ["is_blend"]}
    ranked = with_ranks(
        materialize(errors), "compared", ranks, by=group_keys, ties="first"
    )
    group_metrics = ranked.groupBy(*group_keys).agg(
        expr("n_results * count_if(is_blend) * count_if(NOT is_blend) AS n_pairs"),
        expr("avg(error) FILTER (WHERE NOT is_blend) AS baseline_error"),
        expr("avg(error) FILTER (WHERE is_blend) AS blend_error"),
        expr(
            "n_results * sum(BIGINT(among_both - among_own)) FILTER (WHERE NOT is_blend) AS n_won"
        ),
    )
    return (
        group_metrics.filter("n_pairs > 0")
        .groupBy("date", "position")
        .agg(
            expr("sum(n_pairs) AS n_pairs"),
            expr("sum(baseline_error * n_pairs) / sum(n_pairs) AS mae_baseline"),
            expr("sum(blend_error * n_pairs) / sum(n_pairs) AS mae_blend"),
            expr("sum(n_won) AS n_blend_closer"),
        )
    )


def adp_accuracy(adp: DataFrame, results: DataFrame) -> DataFrame:
    """Measure how well ADP rank predicted actual season points rank, per date and position.

    Each player counts once, with their minimum ADP and best result. ``rank_correlation`` is Spearman's: 1 is perfect.
    """
    min_adp = (
        with_normalized_name(adp.dropna(subset=["player", "adp"]))
        .groupBy(*PLAYER_DATE_KEY)
        .agg(F.min("adp").alias("adp"))
    )
    best_points = round_for_comparison(F.max("actual_points")).alias("points")
    actuals = (
        with_normalized_name(scored_results(results))
        .groupBy(*PLAYER_KEY)
        .agg(best_points)
    )
    group_keys = ["date", "position"]
    ranked = materialize(
        join_on(min_adp, actuals, PLAYER_KEY).select(*group_keys, "adp", "points")
    )
    max_group_rows = estimate_max_group_size(ranked, group_keys)
    for column, descending in (("adp", False), ("points", True)):
        ranked = with_ranks(
            ranked,
            column,
            {f"{column}_rank": []},
            group_keys,
            descending,
            max_group_rows=max_group_rows,
        )
    return ranked.groupBy(*group_keys).agg(
        count("*").alias("n_players"),
        avg(F.abs(col("adp_rank") - col("points_rank"))).alias("mean_rank_error"),
        correlation("adp_rank", "points_rank").alias("rank_correlation"),
    )
