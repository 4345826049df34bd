"""Compare sportsbook lines with the baseline: coverage, differences and lagged correlation with ADP."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, unix_date

from blendrank.football import PLAYER_KEY, LEAGUES, STATS
from blendrank.functions.numbers import correlation, parse_number, round_for_comparison
from blendrank.operators.joins import join_suffixed
from blendrank.operators.ranking import with_ranks
from blendrank.operators.reshape import stack
from blendrank.plans.identity import with_normalized_name
from blendrank.sources.scratch import materialize


def market_edge(projections: DataFrame) -> DataFrame:
    """Compute the max blended score minus the max baseline score per date and player, ranked within position."""
    edges = [
        round_for_comparison(
            F.max(f"vegas_projections_{league}") - F.max(f"espn_projections_{league}")
        ).alias(f"edge_{league}")
        for league in LEAGUES
    ]
    per_player = (
        projections.filter(isnotnull("player")).groupBy("date", *PLAYER_KEY).agg(*edges)
    )
    scored = materialize(per_player.filter(isnotnull("edge_l1")))
    return with_ranks(
        scored, "edge_l1", {"edge_rank": []}, by=["date", "position"], descending=True
    )


def line_coverage(wide_lines: DataFrame, baseline: DataFrame) -> DataFrame:
    """Count baseline players per date, position and stat: those with that line, only other lines, or no lines."""
    baseline_players = (
        baseline.filter(isnotnull("player"))
        .select("date", "position", "player")
        .distinct()
    )
    counts = (
        baseline_players.join(wide_lines.hint("merge"), ["player", "date"], "left")
        .groupBy("date", "position")
        .agg(
            count("*").alias("n_players"),
            count(STATS[0]).alias("n_blended"),
            *(count_if(col(stat) != 0).alias(stat) for stat in STATS),
        )
    )
    return counts.unpivot(
        ["date", "position", "n_players", "n_blended"],
        list(STATS),
        "stat",
        "n_with_line",
    ).select(
        "date",
        "position",
        "stat",
        "n_players",
        "n_with_line",
        (col("n_blended") - col("n_with_line")).alias("n_fallback"),
        (col("n_players") - col("n_blended")).alias("n_unblended"),
    )


def source_gap_by_stat(wide_lines: DataFrame, baseline: DataFrame) -> DataFrame:
    """Summarize the differences between lines and baseline values, where both exist, per date, position and stat."""
    baseline_rows = (
        baseline.filter(isnotnull("player"))
        .select("row_id", "player", "position", "date", *STATS)
        .distinct()
    )
    joined = join_suffixed(
        baseline_rows, wide_lines, ["player", "date"], "inner", ("_text", "_line")
    )
    columns_by_stat = {
        stat: {"text": f"{stat}_text", "line": f"{stat}_line"} for stat in STATS
    }
    line = col("line")
    baseline_value = col("figure")
    return (
        stack(joined, ["date", "position"], "stat", columns_by_stat)
        .filter(line != 0)
        .withColumn("figure", parse_number("text"))
        .filter(baseline_value.isNotNull())
        .groupBy("date", "position", "stat")
        .agg(
            count("*").alias("n_pairs"),
            avg(line).alias("mean_line"),
            avg(baseline_value).alias("mean_baseline"),
            avg(F.abs(line - baseline_value)).alias("mean_abs_gap"),
            count_if(line > baseline_value).alias("n_line_higher"),
        )
    )


def lines_lead_draft_position(
    projections: DataFrame, adp: DataFrame, max_lag_days: int = 3
) -> DataFrame:
    """Correlate the daily change in blended score with the change in ADP 0 to ``max_lag_days`` days later.

    Both series are unioned and aggregated to one row per name and date, so one window computes all lags without a join.
    """
    scores = projections.select(
        "player", "date", col("vegas_projections_l1").alias("score")
    )
    observations = scores.unionByName(
        adp.select("player", "date", "adp"), allowMissingColumns=True
    )
    daily = (
        with_normalized_name(observations.filter(isnotnull("player")))
        .groupBy("player", unix_date("date").alias("day"))
        .agg(F.max("score").alias("score"), F.min("adp").alias("adp"))
    )
    player_window = Window.partitionBy("player").orderBy("day")

    def value_at_offset(column: str, days: int) -> Column:
        return F.max(column).over(player_window.rangeBetween(days, days))

    lags = range(max_lag_days + 1)
    changes = daily.withColumns(
        {
            f"{name}_change": round_for_comparison(
                col(name) - value_at_offset(name, -1)
            )
            for name in ("score", "adp")
        }
    )
    with_lags = changes.withColumns(
        {f"adp_change_{lag}": value_at_offset("adp_change", lag) for lag in lags}
    )
    correlations = with_lags.filter(isnotnull("score_change")).agg(
        *(count(f"adp_change_{lag}").alias(f"n_{lag}") for lag in lags),
        *(
            correlation("score_change", f"adp_change_{lag}").alias(f"r_{lag}")
            for lag in lags
        ),
    )
    return stack(
        correlations,
        [],
        "lag_days",
        {lag: {"n_pairs": f"n_{lag}", "correlation": f"r_{lag}"} for lag in lags},
    )
