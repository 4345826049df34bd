"""Storage for every page ingested into a warehouse, parsed once. All jobs that build rows from pages read from it."""

import datetime as dt
from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from blendrank.functions.dates import is_in_dates
from blendrank.plans.adp import adp_from_pages
from blendrank.plans.captures import PARSED_PAGES_SCHEMA, parse_every_capture
from blendrank.plans.projections import projections_from_pages
from blendrank.sources import files
from blendrank.sources.history import Dates, History, number_of, parse_origin
from blendrank.sources.scratch import materialize_iteration_state
from blendrank.sources.warehouse import FROM_PAGES, Warehouse

SOURCES = {"projections": ("lines", "baseline"), "adp": ("adp",)}
BUILDERS = {"projections": projections_from_pages, "adp": adp_from_pages}

# Placeholder history name for pages whose source feeds no history.
NO_HISTORY = "other"

EXTERNAL_ROWS_REASON = "the snapshot of its date holds rows from elsewhere"

# A full-day snapshot's origin is this prefix followed by the number of the last page store write that it includes.
WATERMARK_PREFIX = f"{FROM_PAGES}_up_to_"

_PER_RUN_TAG = "runs"

# A snapshot key: (history name, date).
Snapshot = tuple[str, dt.date]


class PageStore:
    """Stores parsed pages. Each write's origin records its target histories and whether it is loaded per run."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._texts = History(
            warehouse.spark, f"{warehouse.root}/parsed_pages", PARSED_PAGES_SCHEMA
        )

    def read(self, dates: Dates) -> DataFrame:
        return self._texts.read(dates)

    def dates(self, candidate_dates: Dates | None = None) -> set[dt.date]:
        return set(self._texts.dates(candidate_dates))

    def read_whole_days(self, dates: Dates) -> DataFrame:
        """Read the pages for ``dates``, excluding those loaded per run."""
        paths = [
            path
            for _, path in self._pieces(dates)
            if _PER_RUN_TAG not in _split_origin(path)
        ]
        return files.read_parquet_folders(
            self._texts.spark, paths, PARSED_PAGES_SCHEMA, basePath=self._texts.path
        )

    def last_writes(self, name: str, dates: Dates) -> dict[dt.date, int]:
        """Return each date's last write number for a history, if it has one, ignoring per-run writes."""
        writes = [
            (date, path)
            for date, path in self._pieces(dates)
            if _PER_RUN_TAG not in _split_origin(path)
        ]
        return {
            date: number_of(path)
            for date, path in writes
            if name in _split_origin(path)
        }

    def unfinished(self, name: str, dates: Dates) -> set[dt.date]:
        """Return the dates on which the watermark of a history, or of its quarantine, lags :meth:`last_writes`."""
        last_writes = self.last_writes(name, dates)
        stale_dates = set()
        for table in (
            self._warehouse.history(name),
            self._warehouse.quarantine(name).by_date(self._texts.spark),
        ):
            watermarks = {
                date: get_write_watermark(paths)
                for date, paths in table.pieces(last_writes).items()
            }
            stale_dates |= {
                date
                for date in last_writes
                if watermarks.get(date, -1) < last_writes[date]
            }
        return stale_dates

    def dates_by_runs(self, candidate_dates: Dates) -> set[dt.date]:
        return {
            date
            for date, path in self._pieces(candidate_dates)
            if _PER_RUN_TAG in _split_origin(path)
        }

    def add(
        self,
        captures: DataFrame,
        snapshots: set[Snapshot],
        parse_again: bool,
        by_runs: bool = False,
    ) -> None:
        """Store new captures, or all with ``parse_again``. ``snapshots`` is their :func:`collect_snapshots` result."""
        dates = {date for _, date in snapshots}
        tags = [_PER_RUN_TAG] * by_runs
        existing_snapshots = snapshots & {
            (name, date)
            for date, path in self._pieces(dates)
            for name in _split_origin(path)
        }
        if existing_snapshots and parse_again:
            retained_pages = self.read(dates).join(
                captures.select("capture_id"), "capture_id", "anti"
            )
            origin = "_".join([*SOURCES, NO_HISTORY, *tags])
            self._texts.replace(
                retained_pages.unionByName(parse_every_capture(captures)), origin=origin
            )
            return
        new_pages, unchanged_snapshots = (
            self._new_among(captures, existing_snapshots)
            if existing_snapshots
            else (captures, set())
        )
        if affected_histories := {name for name, _ in snapshots - unchanged_snapshots}:
            origin = "_".join([*sorted(affected_histories), *tags])
            self._texts.append(
                parse_every_capture(new_pages), origin=origin, arranged=True
            )

    def _new_among(
        self, captures: DataFrame, existing_snapshots: set[Snapshot]
    ) -> tuple[DataFrame, set[Snapshot]]:
        """Return the captures that are not yet stored, and the snapshots that have no new captures.

        The comparison uses IDs only. Rows carrying HTML are joined only for snapshots with both new and known pages.
        """
        known_ids = self.read({date for _, date in existing_snapshots}).select(
            "capture_id", lit(True).alias("is_known")
        )
        ids = (
            captures.filter(is_in_snapshots(existing_snapshots))
            .select("capture_id", "source", "date")
            .join(known_ids, "capture_id", "left")
        )
        statuses = ids.select(target_history(), "date", "is_known").distinct().collect()
        with_known, with_new = (
            {row[:2] for row in statuses if row.is_known is flag}
            for flag in (True, None)
        )
        new_pages = captures.filter(~is_in_snapshots(with_known))
        if mixed_snapshots := with_known & with_new:
            late_ids = materialize_iteration_state(
                ids.filter(
                    is_in_snapshots(mixed_snapshots) & isnull("is_known")
                ).select("capture_id")
            )
            new_pages = new_pages.unionByName(
                captures.filter(is_in_snapshots(mixed_snapshots)).join(
                    late_ids, "capture_id", "semi"
                )
            )
        return new_pages, with_known - with_new

    def _pieces(self, dates: Dates) -> list[tuple[dt.date, str]]:
        return [
            (date, path)
            for date, paths in self._texts.pieces(dates).items()
            for path in paths
        ]


def feeds_histories(*histories: str) -> Column:
    """Return a predicate for pages whose source feeds one of these histories."""
    return col("source").isin(
        *(source for name in histories for source in SOURCES[name])
    )


def target_history() -> Column:
    return coalesce(
        *(when(feeds_histories(name), name) for name in SOURCES), lit(NO_HISTORY)
    ).alias("history")


def collect_snapshots(pages: DataFrame) -> set[Snapshot]:
    """Collect the distinct (history, date) pairs in ``pages``. The number of dates bounds the result size."""
    return set(map(tuple, pages.select(target_history(), "date").distinct().collect()))


def get_write_watermark(paths: list[str]) -> int:
    """Return the number of the last page store write in a full-day snapshot, or -1 if it contains any other data."""
    origin = parse_origin(paths[0])
    return (
        int(origin.removeprefix(WATERMARK_PREFIX))
        if len(paths) == 1 and origin.startswith(WATERMARK_PREFIX)
        else -1
    )


def is_in_snapshots(snapshots: Collection[Snapshot]) -> Column:
    """Return a predicate for pages that belong to these snapshots, in a form that can be pushed down to the scan."""

    def build_predicate(name: str) -> Column:
        has_source = (
            ~feeds_histories(*SOURCES) if name == NO_HISTORY else feeds_histories(name)
        )
        return has_source & is_in_dates(
            [date for history, date in snapshots if history == name]
        )

    return reduce(
        or_, map(build_predicate, {name for name, _ in snapshots}), lit(False)
    )


def _split_origin(path: str) -> list[str]:
    return parse_origin(path).split("_")
