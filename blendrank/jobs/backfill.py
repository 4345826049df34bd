"""Backfill the history tables from previously extracted rows, for dates whose raw pages were not retained."""

from functools import partial

from pyspark.sql import DataFrame

from blendrank.concurrency import run_concurrently
from blendrank.operators.views import snapshot_dates
from blendrank.plans.adp import build_adp
from blendrank.plans.projections import build_projections
from blendrank.sources.tables import Tables
from blendrank.sources.warehouse import Warehouse


def backfill(tables: Tables, warehouse: Warehouse) -> None:
    """Backfill both history tables concurrently. Dates missing from the source tables are left unchanged."""
    run_concurrently(
        warehouse.spark,
        lambda: backfill_projections(tables.prop_lines, tables.baseline_raw, warehouse),
        lambda: backfill_adp(tables.adp_raw, warehouse),
    )


def backfill_projections(
    lines: DataFrame, baseline: DataFrame, warehouse: Warehouse
) -> None:
    warehouse.rebuild(
        "projections",
        snapshot_dates(baseline),
        partial(build_projections, lines, baseline),
    )


def backfill_adp(adp_raw: DataFrame, warehouse: Warehouse) -> None:
    warehouse.rebuild("adp", snapshot_dates(adp_raw), partial(build_adp, adp_raw))
