"""Predict actual season points from both forecasts and the draft position.

The model is fitted to the residuals of the draft sheet's points, so with few examples it stays close to the sheet.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from blendrank.football import PLAYER_KEY
from blendrank.models.linear import LinearModel, indicator, position_indicators
from blendrank.operators.joins import join_on
from blendrank.plans.accuracy import scored_results
from blendrank.plans.draft import draft_sheet


def season_examples(
    projections: DataFrame, adp: DataFrame, results: DataFrame
) -> DataFrame:
    """Join each complete result to the player's draft sheet row and baseline points."""
    sheet = draft_sheet(
        projections, adp, extras=[F.max("espn_projections_l1").alias("baseline_points")]
    )
    return join_on(scored_results(results), sheet, PLAYER_KEY)


def _features() -> dict[str, Column]:
    points, zero = col("points_l1"), lit(0.0)
    return {
        "points": points,
        "points_without_lines": points * indicator(~col("blended")),
        "baseline_surplus": coalesce(col("baseline_points") - points, zero),
        "adp": coalesce("adp", zero),
        "undrafted": indicator(isnull("adp")),
        "points_undrafted": points * indicator(isnull("adp")),
        **position_indicators(),
    }


def fit(examples: DataFrame) -> LinearModel:
    return LinearModel.fit(
        examples, _features(), col("actual_points") - col("points_l1"), ridge=0.1
    )


def predict(sheet: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``predicted_points``. Does not require season results."""
    return sheet.withColumn(
        "predicted_points", col("points_l1") + model.predict(_features())
    )
