"""Queries that train, save and apply models. One row in five is held out as a test set."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length

from blendrank.football import PLAYER_KEY, Weights
from blendrank.models import blend_weights, fair_adp, missing_lines, season_points
from blendrank.queries.common import (
    draft_day_snapshots,
    latest_unpaired_projections,
    output_folder,
    publish,
)
from blendrank.queries.draft import draft_sheet
from blendrank.sources.scratch import materialize
from blendrank.sources.tables import Tables

_FOLDS = 5


def learn_blend_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit each stat's line-versus-baseline weight and report the errors of the line, baseline and blend."""
    tables = Tables(spark, data_dir)
    blended_df = latest_unpaired_projections(tables, only_blended=True)
    return publish(
        blend_weights.learn_blend_weights(blended_df, tables.season_results),
        output,
        "blend_weights",
    )


def weighted_blend_board(
    spark: SparkSession, data_dir: str, line_weights: Weights | None = None
) -> DataFrame:
    """Return the latest projections with per-stat weights applied to the lines.

    Before a season, pass the weights fitted on the previous season. By default they are fitted on these tables.
    """
    if line_weights is None:
        line_weights = dict(
            learn_blend_weights(spark, data_dir).select("stat", "line_weight").collect()
        )
    return blend_weights.weighted_points(
        latest_unpaired_projections(Tables(spark, data_dir)), line_weights
    )


def predict_missing_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the sportsbook line for each stat value in the latest baseline snapshot."""
    tables = Tables(spark, data_dir)
    examples_df = _flag_holdout(
        missing_lines.line_examples(tables.prop_lines, tables.baseline_raw),
        col("row_id"),
    )
    model = missing_lines.fit(examples_df.filter(~col("held_out")))
    model.save(spark, f"{output_folder(spark, output)}/missing_lines_model")
    predictions_df = missing_lines.predict(examples_df, model)
    return predictions_df.select(
        "player", "stat", "baseline", "line", "held_out", "predicted_line"
    )


def predict_season_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict season points from both projections and the ADP, and return them with the actual points."""
    tables = Tables(spark, data_dir)
    proj_df, adp_df = draft_day_snapshots(tables)
    examples_df = _flag_holdout(
        season_points.season_examples(proj_df, adp_df, tables.season_results),
        col("result_id"),
    )
    model = season_points.fit(examples_df.filter(~col("held_out")))
    model.save(spark, f"{output_folder(spark, output)}/season_points_model")
    predictions_df = season_points.predict(examples_df, model)
    return predictions_df.select(
        "result_id",
        "player",
        "actual_points",
        "points_l1",
        "held_out",
        "predicted_points",
    )


def learn_fair_draft_position(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each player's fair ADP from position and projected points."""
    sheet_df = _flag_holdout(draft_sheet(spark, data_dir), length("player"))
    model = fair_adp.fit(sheet_df.filter(~col("held_out")))
    model.save(spark, f"{output_folder(spark, output)}/fair_adp_model")
    return fair_adp.predict(sheet_df, model).select(
        *PLAYER_KEY, "adp", "held_out", "fair_adp"
    )


def _flag_holdout(df: DataFrame, split_key: Column) -> DataFrame:
    """Flag the holdout set, then materialize all rows so training and prediction do not recompute them."""
    return materialize(df.withColumn("held_out", split_key % _FOLDS == 0))
