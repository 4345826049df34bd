"""Ingestion job that loads saved pages from all three sources into both date-partitioned histories.

Pages for a date can arrive at any time, in batch or by stream. Each page is parsed once and the result is stored in the
warehouse, and a snapshot is always built from all parsed pages for its date. Where :mod:`blendrank.jobs.runs` tracks a
date's runs separately, only the run that a page belongs to is rebuilt.
"""

import datetime as dt
import logging
from collections.abc import Collection, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blendrank.concurrency import run_concurrently
from blendrank.functions.dates import is_in_dates
from blendrank.jobs.page_store import (
    BUILDERS,
    EXTERNAL_ROWS_REASON,
    WATERMARK_PREFIX,
    PageStore,
    is_in_snapshots,
    feeds_histories,
    collect_snapshots,
    get_write_watermark,
)
from blendrank.jobs.runs import RunLedger
from blendrank.operators.columns import add_constant_columns
from blendrank.operators.views import filter_dates
from blendrank.plans.captures import PAGE_LABELS
from blendrank.schemas import PAGE_CAPTURES
from blendrank.sources.history import History
from blendrank.sources.saved_pages import read_saved_pages
from blendrank.sources.scratch import materialize_iteration_state
from blendrank.sources.warehouse import FROM_PAGES, Warehouse

log = logging.getLogger(__name__)


def read_captures(
    spark: SparkSession,
    path: str,
    dates: Collection[dt.date] | None = None,
    captures_format: str = "parquet",
) -> DataFrame:
    """Read the page captures for ``dates`` (default: all) from a Parquet table or a tree of ``html`` files."""
    if captures_format == "html":
        return read_saved_pages(spark, path, dates)
    if captures_format != "parquet":
        raise ValueError(f"captures are 'parquet' or 'html', not {captures_format!r}")
    captures = spark.read.schema(PAGE_CAPTURES).parquet(path)
    return captures if dates is None else filter_dates(captures, dates)


def run_daily_ingest(
    spark: SparkSession,
    captures_path: str,
    output_path: str,
    dates: Collection[dt.date] | None = None,
    captures_format: str = "parquet",
    replace: bool = False,
) -> Warehouse:
    """Read pages with :func:`read_captures` and :func:`ingest` them into the warehouse at ``output_path``."""
    warehouse = Warehouse(spark, output_path)
    ingest(
        read_captures(spark, captures_path, dates, captures_format),
        warehouse,
        replace=replace,
    )
    return warehouse


def ingest(
    captures: DataFrame,
    warehouse: Warehouse,
    histories: Sequence[str] = tuple(BUILDERS),
    replace: bool = False,
) -> None:
    """Load the pages into the named histories; see :meth:`PageLoader.load`."""
    PageLoader(warehouse, **{name: warehouse.history(name) for name in histories}).load(
        captures, replace
    )


def resume(warehouse: Warehouse, dates: Collection[dt.date] | None = None) -> None:
    """Resume interrupted loads and reprocess quarantined pages, without needing their HTML.

    Uses the stored parsed pages, since the raw input may no longer exist. Pages are assigned to runs by timestamp, as
    in :func:`~blendrank.jobs.runs.reconcile`, so late arrivals repair their runs. Externally loaded rows are preserved.
    """
    page_store = PageStore(warehouse)
    ledger = RunLedger(warehouse)
    dates = page_store.dates(dates)
    per_run_dates = ledger.dates(dates)
    ledger.load(materialize_iteration_state(ledger.waiting(per_run_dates)), repair=True)
    if stale_snapshots := {
        (name, date)
        for name in BUILDERS
        for date in page_store.unfinished(name, dates - per_run_dates)
    }:
        ingest(
            page_store.read({date for _, date in stale_snapshots}).filter(
                is_in_snapshots(stale_snapshots)
            ),
            warehouse,
        )


class PageLoader:
    """Incrementally loads page captures into the given histories of a warehouse.

    Each snapshot and its quarantine partition record a watermark: the last page store write that they include. Pending
    work is therefore derived from stored state, and an interrupted load can resume from any point.
    """

    def __init__(self, warehouse: Warehouse, **histories: History):
        self._spark = warehouse.spark
        self._histories = histories
        self._pages = PageStore(warehouse)
        self._ledger = RunLedger(warehouse)
        self._quarantine = cache(warehouse.quarantine)

    def load(self, captures: DataFrame, replace: bool = False) -> None:
        """Parse and store new captures, then build the snapshots for their dates.

        A snapshot with externally loaded rows is left unchanged, and the pages for its date are quarantined.
        ``replace`` overrides that, and also reparses previously stored captures.
        """
        captures = captures.filter(feeds_histories(*self._histories))
        incoming_snapshots = collect_snapshots(captures)
        if per_run_dates := self._ledger.dates(
            {date for _, date in incoming_snapshots}
        ):
            self._ledger.load(
                filter_dates(captures, per_run_dates), repair=True, replace=replace
            )
            captures = captures.filter(~is_in_dates(per_run_dates))
            incoming_snapshots = {
                (name, date)
                for name, date in incoming_snapshots
                if date not in per_run_dates
            }
        if incoming_snapshots:
            self._pages.add(captures, incoming_snapshots, parse_again=replace)
            dates_by_history = {
                name: sorted(
                    date for history, date in incoming_snapshots if history == name
                )
                for name, _ in incoming_snapshots
            }
            run_concurrently(
                self._spark,
                *(
                    partial(self._build, *item, replace)
                    for item in dates_by_history.items()
                ),
            )

    def _build(self, name: str, dates: list[dt.date], replace: bool) -> None:
        history = self._histories[name]
        watermarks = {
            date: get_write_watermark(paths)
            for date, paths in history.pieces(dates).items()
        }
        external_dates = [date for date in history.dates(dates) if watermarks[date] < 0]
        if external_dates:
            log.warning(
                "%s: the snapshots of %s hold rows from elsewhere",
                name,
                ", ".join(map(str, external_dates)),
            )
            blocked_pages = (
                self._pages.read([] if replace else external_dates)
                .filter(feeds_histories(name))
                .select(*PAGE_LABELS)
            )
            page_quarantine = self._quarantine(f"{name}_held_back")
            page_quarantine.add("page", blocked_pages, lit(EXTERNAL_ROWS_REASON))
            page_quarantine.store(external_dates)
        pending_dates = (
            dates
            if replace
            else sorted(self._pages.unfinished(name, dates).difference(external_dates))
        )
        log.info("%s: %d of %d dates are due", name, len(pending_dates), len(dates))
        if not pending_dates:
            return
        df = add_constant_columns(
            BUILDERS[name](self._pages.read(pending_dates), self._quarantine(name)),
            origin=FROM_PAGES,
        )
        origin = f"{WATERMARK_PREFIX}{max(self._pages.last_writes(name, pending_dates).values())}"
        write = (
            partial(history.replace, dates=pending_dates)
            if watermarks.keys() & pending_dates
            else history.append
        )
        write_quarantine = partial(self._quarantine(name).store, pending_dates, origin)
        run_concurrently(
            self._spark,
            partial(write, df, origin=origin, arranged=True),
            write_quarantine,
        )
