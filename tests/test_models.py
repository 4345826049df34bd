"""Tests that evaluate the models on held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from blendrank.football import STATS
from blendrank.models.linear import LinearModel
from blendrank.queries import models
from tests.builders import SCHEMAS, read_rows, write_tables

PREDICTIONS = [
    (models.predict_missing_lines, "predicted_line", "missing_lines_model"),
    (models.predict_season_points, "predicted_points", "season_points_model"),
    (models.learn_fair_draft_position, "fair_adp", "fair_adp_model"),
]


def test_predicted_lines_outperform_baseline(spark, large_dir):
    predictions_pdf = models.predict_missing_lines(spark, large_dir).toPandas()
    holdout_pdf = predictions_pdf[
        predictions_pdf.held_out & predictions_pdf.line.notna()
    ]
    scale = holdout_pdf.baseline.clip(lower=1)
    model_error, baseline_error = (
        ((holdout_pdf[column] - holdout_pdf.line).abs() / scale).mean()
        for column in ("predicted_line", "baseline")
    )
    assert len(holdout_pdf) > 1_000 and (predictions_pdf.predicted_line >= 0).all()
    assert not predictions_pdf.duplicated(["player", "stat"]).any()
    assert model_error <= 0.9 * baseline_error


def test_predicted_points_outperform_draft_sheet(spark, large_dir):
    holdout_pdf = (
        models.predict_season_points(spark, large_dir).where("held_out").toPandas()
    )
    model_mse, draft_sheet_mse = (
        ((holdout_pdf[column] - holdout_pdf.actual_points) ** 2).mean()
        for column in ("predicted_points", "points_l1")
    )
    assert len(holdout_pdf) > 500
    assert model_mse < draft_sheet_mse


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_fair_adp_halves_mae_of_mean_predictor(spark, request, tables):
    predictions_pdf = (
        models.learn_fair_draft_position(spark, request.getfixturevalue(tables))
        .toPandas()
        .dropna(subset="adp")
    )
    holdout_pdf = predictions_pdf[predictions_pdf.held_out]
    train_mean = predictions_pdf[~predictions_pdf.held_out].adp.mean()
    assert len(holdout_pdf) > 50
    assert (holdout_pdf.fair_adp - holdout_pdf.adp).abs().mean() <= 0.5 * (
        holdout_pdf.adp - train_mean
    ).abs().mean()


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "prediction"), [case[:2] for case in PREDICTIONS])
def test_predictions_stay_finite_with_few_or_no_examples(
    spark, request, tables, query, prediction
):
    rows = query(spark, request.getfixturevalue(tables)).collect()
    assert bool(rows) == (tables == "awkward_dir")
    assert np.isfinite([row[prediction] for row in rows]).all()


@pytest.mark.parametrize(
    ("case", "table", "key", "spoiled"),
    [
        (PREDICTIONS[0], "prop_lines", "player", {"value": "9999"}),
        (PREDICTIONS[1], "season_results", "result_id", dict.fromkeys(STATS, 9999)),
        (PREDICTIONS[2], "adp_raw", "player", {"adp": "9999"}),
    ],
)
def test_holdout_labels_do_not_leak_into_saved_model(
    spark, small_dir, tmp_path, case, table, key, spoiled
):
    query, _, model_name = case
    holdout_keys = {
        row[key]
        for row in query(spark, small_dir, str(tmp_path / "first"))
        .where("held_out")
        .collect()
    }
    tables = {name: read_rows(small_dir, name) for name in SCHEMAS}
    tables[table] = [
        row | spoiled if row[key] in holdout_keys else row for row in tables[table]
    ]
    query(spark, write_tables(tmp_path, **tables), str(tmp_path / "second"))
    original_model, retrained_model = (
        LinearModel.load(spark, str(tmp_path / run / model_name))
        for run in ("first", "second")
    )
    assert holdout_keys and any(original_model.weights.values())
    assert retrained_model.weights == pytest.approx(
        original_model.weights
    ) and retrained_model.intercept == pytest.approx(original_model.intercept)


def test_fit_recovers_linear_relationship(spark):
    features = {"x": col("id").cast("double"), "constant": lit(1.0)}
    model = LinearModel.fit(spark.range(100), features, col("id") * 3.0 + 7, ridge=1e-6)
    assert spark.range(200, 201).select(model.predict(features)).first()[
        0
    ] == pytest.approx(607)


def test_save_overwrites_existing_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LinearModel.load(spark, str(tmp_path))
    for model in (
        LinearModel(1.0, {"x": 2.0}),
        LinearModel(-0.1, {"x": 1e-17, "it's new": 3.0}),
    ):
        model.save(spark, str(tmp_path))
        assert LinearModel.load(spark, str(tmp_path)) == model
