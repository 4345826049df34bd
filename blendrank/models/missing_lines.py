"""Impute missing sportsbook lines from baseline projections.

Lines tend to be lower than the baseline, so players who fall back to it are overrated relative to players with lines.
The model predicts the log ratio of line to baseline from the stat, the position and the baseline value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    nullifzero,
)

from blendrank.football import STATS
from blendrank.functions.numbers import parse_number
from blendrank.models.linear import LinearModel, indicator, position_indicators
from blendrank.operators.joins import join_suffixed
from blendrank.operators.reshape import last_per_key, stack
from blendrank.operators.views import latest_date, filter_dates
from blendrank.plans.lines import pivot_lines

# Clip outliers: a line more than this factor from the baseline is usually a misparsed card or a player name collision.
_MAX_RATIO = 1.7


def line_examples(lines: DataFrame, baseline: DataFrame) -> DataFrame:
    """Pair each positive stat in the latest baseline with its ``line``, if any, using each player's latest capture."""
    dates = [latest_date(baseline)]
    snapshot = filter_dates(baseline, dates).filter(isnotnull("player"))
    parsed = snapshot.select(
        "player",
        "position",
        "captured_at",
        "row_id",
        *(parse_number(s).alias(s) for s in STATS),
    )
    latest = last_per_key(parsed, ["player"], ["captured_at", "row_id"])
    joined = join_suffixed(
        latest,
        pivot_lines(filter_dates(lines, dates)),
        ["player"],
        "left",
        ("_baseline", "_line"),
    )
    stat_columns = {
        stat: {"baseline": f"{stat}_baseline", "line": f"{stat}_line"} for stat in STATS
    }
    examples = stack(
        joined, ["row_id", "player", "position"], "stat", stat_columns
    ).filter(col("baseline") > 0)
    return examples.withColumn("line", nullifzero("line"))


def _features() -> dict[str, Column]:
    features = position_indicators()
    for stat in STATS:
        features[f"is_{stat}"] = indicator(col("stat") == stat)
        features[f"log_{stat}"] = features[f"is_{stat}"] * log1p("baseline")
    return features


def fit(examples: DataFrame) -> LinearModel:
    """Fit the model on the examples that have a line."""
    ratio = greatest(
        least(col("line") / col("baseline"), lit(_MAX_RATIO)), lit(1 / _MAX_RATIO)
    )
    return LinearModel.fit(
        examples.filter(isnotnull("line")), _features(), log(ratio), ridge=1e-4
    )


def predict(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``predicted_line``, which is always positive."""
    return examples.withColumn(
        "predicted_line", col("baseline") * exp(model.predict(_features()))
    )
