"""Learn per-stat weights for blending sportsbook lines with baseline projections, using a completed season."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sqrt,
    var_pop,
)

from blendrank.football import PLAYER_KEY, LEAGUES, STATS, Weights
from blendrank.functions.scoring import score
from blendrank.operators.joins import join_on
from blendrank.operators.reshape import stack
from blendrank.sources.scratch import materialize

_PLAYER_STAT_KEY = (*PLAYER_KEY, "stat")


def learn_blend_weights(unpaired: DataFrame, results: DataFrame) -> DataFrame:
    """Fit the per-stat weight w in [0, 1] that minimizes the squared error of ``w * line + (1 - w) * baseline``.

    A training example combines a player's result with a baseline value and a different blended value, both from one
    snapshot of the unpaired projections. The error is quadratic in w, so the optimal weight is a ratio of two sums.
    """
    examples = materialize(_aggregate_examples(unpaired, results))
    n = col("n")
    residual = col("shortfall")
    spread = col("spread")
    optimum = F.sum(n * residual * spread) / F.sum(
        n * (spread * spread + col("spread_variance"))
    )
    weights = examples.groupBy("stat").agg(
        greatest(least(optimum, lit(1.0)), lit(0.0)).alias("line_weight")
    )

    def rmse(weight: Column | float) -> Column:
        variance = col("spread_variance") * weight**2 + col("result_variance")
        return sqrt(
            F.sum(n * ((spread * weight - residual) ** 2 + variance)) / F.sum(n)
        )

    # Use a second pass, since deriving the errors from the sums causes catastrophic cancellation for a close fit.
    return (
        examples.join(weights, "stat")
        .groupBy("stat")
        .agg(
            F.sum(n).alias("n_examples"),
            F.max("line_weight").alias("line_weight"),
            rmse(0.0).alias("rmse_baseline"),
            rmse(1.0).alias("rmse_line"),
            rmse(col("line_weight")).alias("rmse_mixed"),
        )
    )


def weighted_points(
    unpaired: DataFrame, line_weights: Weights, scoring_rules: Weights = LEAGUES["l1"]
) -> DataFrame:
    """Return each player's maximum ``baseline_points`` and ``weighted_points`` over rows with all eight baseline stats.

    Each baseline value is interpolated towards its line by the stat's weight, which defaults to 1 if none was learned.
    """

    def blend_stat(stat: str) -> Column:
        baseline = col(f"{stat}_espn")
        return baseline + (
            coalesce(f"{stat}_dk", baseline) - baseline
        ) * line_weights.get(stat, 1.0)

    complete_rows = unpaired.dropna(
        subset=["player", *(f"{stat}_espn" for stat in STATS)]
    )
    return (
        complete_rows.withColumns({stat: blend_stat(stat) for stat in STATS})
        .groupBy(*PLAYER_KEY)
        .agg(
            F.max(score(scoring_rules, "_espn")).alias("baseline_points"),
            F.max(score(scoring_rules)).alias("weighted_points"),
        )
    )


def _aggregate_examples(unpaired: DataFrame, results: DataFrame) -> DataFrame:
    """Aggregate training examples to one row per player, stat and baseline value, with their count as ``n``.

    Joining duplicate results, baseline rows and blends directly would fan out. Squared errors only need the mean and
    variance of two differences: result minus baseline (``shortfall``) and blended value minus baseline (``spread``).
    """
    stat_columns = {
        stat: {"baseline": f"{stat}_espn", "line": f"{stat}_dk"} for stat in STATS
    }
    forecasts = stack(
        materialize(unpaired.filter(isnotnull("player"))),
        PLAYER_KEY,
        "stat",
        stat_columns,
    )
    actuals = results.unpivot(list(PLAYER_KEY), list(STATS), "stat", "result")
    moments = (
        forecasts.unionByName(actuals, allowMissingColumns=True)
        .groupBy(*_PLAYER_STAT_KEY)
        .agg(
            *(count(name).alias(f"n_{name}s") for name in ("line", "result")),
            *(avg(name).alias(f"mean_{name}") for name in ("line", "result")),
            *(var_pop(name).alias(f"{name}_variance") for name in ("line", "result")),
            expr("if(min(line) = max(line), min(line), NULL) AS only_line"),
        )
    )
    baselines = forecasts.filter(isnotnull("baseline")).groupBy(
        *_PLAYER_STAT_KEY, "baseline"
    )
    baselines = baselines.agg(
        count("*").alias("n_figures"), expr("count_if(line = baseline) AS n_kept")
    )
    # A player's blends either share one line or each fall back to their baseline. Exclude those equal to this baseline.
    example_groups = join_on(baselines, moments, _PLAYER_STAT_KEY).withColumn(
        "n_other", expr("if(only_line = baseline, 0, n_lines - n_kept)")
    )
    # Excluded blends contribute zero to the sums of differences, so the moments only need rescaling.
    return example_groups.filter("n_other > 0 AND n_results > 0").selectExpr(
        "stat",
        "n_figures * n_other * n_results AS n",
        "mean_result - baseline AS shortfall",
        "result_variance",
        "n_lines / n_other AS scale",
        "scale * (mean_line - baseline) AS spread",
        "greatest(scale * line_variance + (1 / scale - 1) * spread * spread, 0) AS spread_variance",
    )
