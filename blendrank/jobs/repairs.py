"""Idempotent repair jobs for stored histories. Each rebuilds only the affected dates and returns them.

Repairs based on extracted rows skip the dates that were built from pages.
"""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from blendrank.functions.dates import is_loaded_after_snapshot_date
from blendrank.jobs.ingest import PageLoader
from blendrank.operators.reshape import last_per_key, union_batches
from blendrank.operators.views import filter_dates, snapshot_dates
from blendrank.plans.adp import build_adp
from blendrank.plans.projections import build_projections
from blendrank.schemas import TEXT, extend_schema
from blendrank.sources.history import History
from blendrank.sources.scratch import materialize
from blendrank.sources.warehouse import Warehouse


def adp_with_origin(warehouse: Warehouse) -> History:
    """Return the ADP history with its optional ``origin`` column, which is null in snapshots written without it."""
    return History(
        warehouse.spark,
        warehouse.adp.path,
        extend_schema(warehouse.adp.schema, origin=TEXT),
    )


def catch_up_adp(captures: DataFrame, warehouse: Warehouse) -> list[dt.date]:
    """Backfill the dates that have saved ADP pages but no stored rows, with origin ``pages``."""
    history = adp_with_origin(warehouse)
    captured_dates = snapshot_dates(captures.filter(col("source") == "adp"))
    missing_dates = sorted(set(captured_dates) - set(history.dates(captured_dates)))
    if missing_dates:
        PageLoader(warehouse, adp=history).load(filter_dates(captures, missing_dates))
    return missing_dates


def replace_rerun_snapshots(adp_raw: DataFrame, warehouse: Warehouse) -> list[dt.date]:
    """Rebuild the dates that have duplicate rows for a list position, keeping each position's latest capture."""
    dedup_key = ["date", "page_no", "row_no"]
    rerun_dates = snapshot_dates(
        adp_raw.groupBy(*dedup_key).count().filter(col("count") > 1)
    )
    if not rerun_dates:
        return []
    deduplicated_df = materialize(
        last_per_key(
            filter_dates(adp_raw, rerun_dates), dedup_key, ["captured_at", "row_id"]
        )
    )
    return warehouse.rebuild("adp", rerun_dates, partial(build_adp, deduplicated_df))


def restate_late_projections(
    lines: DataFrame,
    baseline: DataFrame,
    warehouse: Warehouse,
    loaded_since: dt.date | None = None,
) -> list[dt.date]:
    """Fully rebuild the dates with late-arriving cards or baseline rows, meaning those loaded on a later day.

    A scheduled repair passes the date of its last run as ``loaded_since``, so older arrivals are not reprocessed.
    """
    inputs = lines, baseline
    late_df = union_batches(*(df.select("date", "loaded_at") for df in inputs)).filter(
        is_loaded_after_snapshot_date()
    )
    dates = snapshot_dates(
        late_df.filter(col("loaded_at").cast("date") >= loaded_since)
        if loaded_since
        else late_df
    )
    build = partial(build_projections, *(filter_dates(df, dates) for df in inputs))
    return warehouse.rebuild("projections", dates, build)
