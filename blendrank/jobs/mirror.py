"""Sync the warehouse's histories to SQL database tables, including new dates, reruns and repairs.

For each table, ``<table>_mirrored`` records which history write each date was copied from. Data and sync state are
updated in one transaction, so the job detects its own pending work, can be stopped and rerun at any time, and never
exposes a partial snapshot to a dashboard that reads the database.
"""

import datetime as dt
import logging
from posixpath import basename

from blendrank.schemas import DATE, TEXT, schema
from blendrank.sources import files
from blendrank.sources.database import SqlDatabase, date_literal, delete_dates
from blendrank.sources.history import History
from blendrank.sources.warehouse import HISTORY_TABLES, Warehouse

log = logging.getLogger(__name__)

_SYNC_STATE_SCHEMA = schema(date=DATE, write=TEXT)


def mirror_histories(
    warehouse: Warehouse,
    database: SqlDatabase,
    replace: bool = False,
    dates_per_commit: int = 7,
) -> dict[str, list[dt.date]]:
    """Copy the snapshots that are missing or stale in the database, and return the copied dates for each history.

    Dates with externally loaded rows in the database are skipped unless ``replace`` is set. Dates that have never
    existed in the warehouse are never modified.
    """
    return {
        name: _mirror_history(
            warehouse.history(name), database, table, replace, dates_per_commit
        )
        for name, (table, _) in HISTORY_TABLES.items()
    }


def _mirror_history(
    history: History,
    database: SqlDatabase,
    table: str,
    replace: bool,
    dates_per_commit: int,
) -> list[dt.date]:
    spark = history.spark
    state_table = f"{table}_mirrored"
    for name, table_schema in (
        (table, history.schema),
        (state_table, _SYNC_STATE_SCHEMA),
    ):
        database.append(files.create_empty_df(spark, table_schema), name)
    synced_writes = dict(
        database.read(spark, state_table, _SYNC_STATE_SCHEMA).collect()
    )
    latest_writes = {
        date: basename(paths[-1]) for date, paths in history.pieces().items()
    }
    external_dates = (
        set()
        if replace
        else (database.dates(spark, table) - synced_writes.keys())
        & latest_writes.keys()
    )
    if external_dates:
        log.warning(
            "%s: the rows of %s came from elsewhere and stay",
            table,
            ", ".join(map(str, sorted(external_dates))),
        )
    pending_dates = sorted(
        date
        for date in latest_writes.keys() - external_dates
        if synced_writes.get(date) != latest_writes[date]
    )
    log.info(
        "%s: %d of %d dates are due", table, len(pending_dates), len(latest_writes)
    )
    for start in range(0, len(pending_dates), dates_per_commit):
        dates = pending_dates[start : start + dates_per_commit]
        state_values = ", ".join(
            f"({date_literal(date)}, '{latest_writes[date]}')" for date in dates
        )
        state_upsert_sql = (
            delete_dates(state_table, dates),
            f"INSERT INTO {state_table} VALUES {state_values}",
        )
        database.replace(history.read(dates), table, dates, along_with=state_upsert_sql)
    return pending_dates
