"""Predict average draft position (ADP) from projected points.

The curve is steep for starters and flat for reserves, so it is modeled as a piecewise linear function of points, with
intercept and slope adjustments per position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnotnull, least, lit

from blendrank.models.linear import LinearModel, position_indicators

_KNOTS = range(40, 440, 40)
_FIRST_PICK = 1.0


def _features() -> dict[str, Column]:
    points = (col("points_l1") + col("points_l2")) / 2
    position_flags = position_indicators()
    return {
        # Each feature is capped at its knot, so the curve is flat beyond the last knot.
        **{f"points_up_to_{knot}": least(points, lit(knot)) for knot in _KNOTS},
        "league_difference": col("points_l2") - col("points_l1"),
        **position_flags,
        **{f"points_if_{name}": points * flag for name, flag in position_flags.items()},
    }


def fit(sheet: DataFrame) -> LinearModel:
    """Fit the model on the draft sheet rows that have an ADP."""
    return LinearModel.fit(
        sheet.filter(isnotnull("adp")), _features(), col("adp"), ridge=0.05
    )


def predict(sheet: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``fair_adp`` for every player, including those without an ADP."""
    return sheet.withColumn(
        "fair_adp", greatest(model.predict(_features()), lit(_FIRST_PICK))
    )
