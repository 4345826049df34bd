"""Monitoring reports on warehouse contents and quarantined records."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct, expr

from blendrank.jobs.runs import RunLedger
from blendrank.operators.columns import add_constant_columns
from blendrank.operators.views import filter_dates
from blendrank.sources.warehouse import HISTORY_TABLES, Warehouse


def snapshot_totals(
    warehouse: Warehouse, dates: Collection[dt.date] | None = None
) -> DataFrame:
    """Return control totals per history and date: rows, distinct players, baseline points or ADP, and blended points."""
    projections = warehouse.projections.read(dates).selectExpr(
        "date",
        "player",
        "espn_projections_l1 AS value",
        "vegas_projections_l1 AS blended",
    )
    adp = warehouse.adp.read(dates).selectExpr("date", "player", "adp AS value")
    combined = add_constant_columns(projections, history="projections").unionByName(
        add_constant_columns(adp, history="adp"), allowMissingColumns=True
    )
    return combined.groupBy("history", "date").agg(
        count("*").alias("n_rows"),
        countDistinct("player").alias("n_players"),
        F.sum("value").alias("total"),
        F.sum("blended").alias("blended_total"),
    )


def run_totals(
    warehouse: Warehouse, dates: Collection[dt.date] | None = None
) -> DataFrame:
    """Return each run's capture count, duration in whole seconds, rows per history, and rank and blended point sums."""
    ledger = RunLedger(warehouse)
    run_key = ["date", "run_no"]
    totals = ledger.runs(dates).selectExpr(
        *run_key, "n_captures", "timestampdiff(SECOND, first, last) AS duration_s"
    )
    sum_exprs = {
        "adp": "sum(position_rank) AS rank_total",
        "projections": "sum(vegas_projections_l1) AS blended_total",
    }
    for name, sum_expr in sum_exprs.items():
        history_totals = (
            ledger.rows(name, dates)
            .groupBy(*run_key)
            .agg(count("*").alias(f"n_{name}"), expr(sum_expr))
        )
        totals = totals.join(history_totals, run_key, "left").fillna(0, [f"n_{name}"])
    return totals.select(
        *run_key,
        "n_captures",
        "duration_s",
        "n_adp",
        "n_projections",
        "rank_total",
        "blended_total",
    )


def quarantine_counts(
    warehouse: Warehouse, dates: Collection[dt.date] | None = None
) -> DataFrame:
    """Count quarantined records by date, kind and reason, with the lowest capture id, if any, for debugging."""
    quarantined = (
        warehouse.refused()
        if dates is None
        else filter_dates(warehouse.refused(), dates)
    )
    return quarantined.groupBy("date", "kind", "reason").agg(
        count("*").alias("n_records"), F.min("capture_id").alias("first_capture_id")
    )


def find_missing_snapshots(
    warehouse: Warehouse, dates: Collection[dt.date]
) -> list[tuple[str, dt.date]]:
    """Return (history, date) pairs with no rows, e.g. when a site changed its markup and all pages were rejected."""
    stored_dates = {
        name: warehouse.history(name).dates(dates) for name in HISTORY_TABLES
    }
    return [
        (name, date)
        for name in stored_dates
        for date in sorted(dates)
        if date not in stored_dates[name]
    ]
