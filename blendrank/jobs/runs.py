"""Load collection runs independently, handling late and out-of-order pages.

A ledger records every stored run with its captures and time span, and incoming pages are matched against it.
Blends and ranks are computed per run. Stored rows carry the run id but not the run number, so backfilling an earlier
run renumbers later runs without rewriting their rows.

A batch is written in three steps: the parsed pages, the rows of each history table, and finally the ledger. Each step
derives its pending work from the stored state, so loads are idempotent and can be retried after a failure at any point.

:mod:`blendrank.jobs.ingest` instead treats all pages of a date as one run. When the ledger encounters such a date, it
adopts those pages as the first run and manages the date from then on, whichever job loads its pages.
"""

import datetime as dt
import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, get_json_object

from blendrank.concurrency import run_concurrently
from blendrank.jobs.page_store import (
    BUILDERS,
    EXTERNAL_ROWS_REASON,
    NO_HISTORY,
    WATERMARK_PREFIX,
    PageStore,
    Snapshot,
    target_history,
    is_in_snapshots,
    feeds_histories,
    collect_snapshots,
)
from blendrank.operators.columns import add_constant_columns
from blendrank.operators.reshape import union_batches
from blendrank.operators.views import filter_dates
from blendrank.plans.captures import collection_runs
from blendrank.plans.runs import (
    PAGE_COLUMNS,
    assign_daily_runs,
    assign_pages_to_runs,
    resolve_run_id,
    run_spans,
)
from blendrank.schemas import LONG, RUN_LEDGER, TEXT, extend_schema
from blendrank.sources.history import Dates, History, parse_origin
from blendrank.sources.scratch import (
    materialize,
    materialize_iteration_state,
    short_lived_tables,
)
from blendrank.sources.warehouse import FROM_PAGES, Warehouse

log = logging.getLogger(__name__)

_RUNS_ORIGIN = f"{FROM_PAGES}_of_runs"

# Maps run id to date. Runs are separated by a two-hour gap, so the number of runs per date is bounded.
Runs = dict[int, dt.date]


def reconcile(
    captures: DataFrame,
    warehouse: Warehouse,
    run_no: int | None = None,
    replace: bool = False,
) -> None:
    """Load one batch and rebuild only the stored runs that its pages extend or merge; see :class:`RunLedger`."""
    RunLedger(warehouse).load(captures, repair=True, run_no=run_no, replace=replace)


def ingest_runs(
    captures: DataFrame,
    warehouse: Warehouse,
    run_numbers: Collection[int] | None = None,
) -> None:
    """Append the runs that are new. No stored row changes, so a late page of a stored run is held back.

    ``run_numbers`` picks some runs of each date, as counted among ``captures``.
    """
    if run_numbers is not None:
        selected_runs = collection_runs(captures).filter(
            col("run_no").isin(*run_numbers)
        )
        spans = broadcast(
            materialize_iteration_state(
                selected_runs.withColumnRenamed("date", "run_date")
            )
        )
        captures = captures.join(
            spans,
            expr("`date` = run_date AND captured_at BETWEEN first AND last"),
            "semi",
        )
    RunLedger(warehouse).load(captures, repair=False)


def add_run(captures: DataFrame, warehouse: Warehouse, run_no: int) -> None:
    """Like :func:`ingest_runs`, but assign the pages to run ``run_no`` of their dates, ignoring any timestamps."""
    RunLedger(warehouse).load(captures, repair=False, run_no=run_no)


@dataclass(frozen=True)
class _StoredState:
    """The stored state of ``dates`` before a batch is loaded. ``entries`` also covers the ``adopted`` dates.

    ``stored`` maps ``ledger`` to the runs in ``entries``, and each history table to the runs it has rows for. In the
    ``foreign`` snapshots, rows without a run id came from an external source and must be preserved.
    """

    dates: set[dt.date]
    adopted: set[dt.date]
    entries: DataFrame
    stored: dict[str, Runs]
    foreign: set[Snapshot]


@dataclass(frozen=True)
class _LoadPlan:
    """The ``matched`` pages of a batch's dates, their ``runs``, and the ids to add (``new``) or rebuild (``redone``)."""

    matched: DataFrame
    runs: Runs
    new: set[int]
    redone: set[int]


class RunLedger:
    """Tracks the collection runs in a warehouse. Assumes a single writer."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._pages = PageStore(warehouse)
        self._ledger = History(
            warehouse.spark, f"{warehouse.root}/run_ledger", RUN_LEDGER
        )
        self._histories = {
            name: with_run_ids(warehouse.history(name)) for name in BUILDERS
        }

    def entries(self, dates: Dates | None = None) -> DataFrame:
        """Return one row per capture of a stored run, with that run's id, number and time span."""
        return self._ledger.read(dates)

    def runs(self, dates: Dates | None = None) -> DataFrame:
        return run_spans(self.entries(dates))

    def rows(self, name: str, dates: Dates | None = None) -> DataFrame:
        """Read a history table with a ``run_no`` column, which is null for rows whose run is not in the ledger."""
        run_numbers = broadcast(
            self.entries(dates).select("run_id", "run_no").distinct()
        )
        rows = (
            self._histories[name]
            .read(dates)
            .withColumn("run_id", resolve_run_id())
            .join(run_numbers, "run_id", "left")
        )
        return rows.select(*self._warehouse.history(name).schema.names, "run_no")

    def dates(self, candidate_dates: Dates) -> set[dt.date]:
        """Return the candidate dates that are loaded per run."""
        return {
            *self._ledger.dates(candidate_dates),
            *self._pages.dates_by_runs(candidate_dates),
        }

    def waiting(self, dates: Dates) -> DataFrame:
        """Return stored pages with no assigned run, either quarantined or left over from an interrupted load."""
        return (
            self._pages.read(dates)
            .select(*PAGE_COLUMNS)
            .join(self.entries(dates), "capture_id", "anti")
        )

    def load(
        self,
        captures: DataFrame,
        repair: bool,
        run_no: int | None = None,
        replace: bool = False,
    ) -> None:
        """Load one batch using :func:`~blendrank.plans.runs.assign_pages_to_runs`, skipping already loaded captures.

        Unassignable pages stay in the page store and are listed in the quarantine until a later load can assign them.
        The same applies to pages without a ``run_no`` on a date that has external rows, which they might duplicate.
        ``replace`` drops those rows instead, and also re-parses already loaded captures and rebuilds their runs.
        """
        incoming_snapshots = collect_snapshots(captures)
        if not incoming_snapshots:
            return
        with short_lived_tables():
            state = self._before(
                {date for _, date in incoming_snapshots},
                replaced=incoming_snapshots if replace else set(),
            )
            rebuild_ids = {
                _default_run_id(date)
                for name in BUILDERS
                for date in self._pages.unfinished(name, state.adopted)
            }
            self._pages.add(
                captures, incoming_snapshots, parse_again=replace, by_runs=True
            )

            matched = materialize_iteration_state(
                self._match(captures, state, repair, run_no)
            )
            assignments = (
                matched.select("run_id", "date", target_history()).distinct().collect()
            )
            runs = {
                run_id: date for run_id, date, _ in assignments if run_id is not None
            }
            histories_with_rejects = {
                name for run_id, _, name in assignments if run_id is None
            }
            rebuild_ids |= (
                _get_run_ids_for_captures(matched, captures) if replace else set()
            )
            plan = _LoadPlan(
                matched,
                runs,
                runs.keys() - state.stored["ledger"].keys(),
                rebuild_ids & runs.keys(),
            )

            updates = [partial(self._update, name, state, plan) for name in BUILDERS]
            run_concurrently(
                self._warehouse.spark,
                *updates,
                partial(self._hold_back, matched, state.dates, histories_with_rejects),
            )
            if changed_dates := {
                runs[run_id] for run_id in plan.new
            } | state.adopted & set(runs.values()):
                self._ledger.replace(matched.filter("reason IS NULL"), changed_dates)

    def superseded(self) -> list[str]:
        """Return the directories of superseded ledger versions, which are safe to delete."""
        return self._ledger.superseded()

    def _before(self, dates: set[dt.date], replaced: set[Snapshot]) -> _StoredState:
        adopted_dates = self._adoptable(dates)
        daily_runs = assign_daily_runs(self._pages.read_whole_days(adopted_dates))
        entries = self.entries(dates).unionByName(daily_runs, allowMissingColumns=True)
        tables = {"ledger": entries} | {
            name: history.read(dates) for name, history in self._histories.items()
        }
        run_id_dfs = (
            add_constant_columns(
                df.select(resolve_run_id().alias("run"), "date"), name=name
            )
            for name, df in tables.items()
        )
        run_rows = union_batches(*run_id_dfs).distinct().collect()
        runs_by_table = {
            name: {row.run: row.date for row in run_rows if row.name == name}
            for name in tables
        }
        untracked_ids = (
            set(map(_default_run_id, dates - adopted_dates))
            - runs_by_table["ledger"].keys()
        )
        external_snapshots = {
            (name, runs_by_table[name][run_id])
            for name in BUILDERS
            for run_id in untracked_ids & runs_by_table[name].keys()
        }
        return _StoredState(
            dates, adopted_dates, entries, runs_by_table, external_snapshots - replaced
        )

    def _adoptable(self, dates: set[dt.date]) -> set[dt.date]:
        """Return the dates missing from the ledger whose rows, if any, were all built from stored pages."""
        candidate_dates = dates - set(self._ledger.dates(dates))
        for history in self._histories.values():
            for date, pieces in history.pieces(history.dates(candidate_dates)).items():
                if not all(
                    parse_origin(piece).startswith((WATERMARK_PREFIX, _RUNS_ORIGIN))
                    for piece in pieces
                ):
                    candidate_dates.discard(date)
        return candidate_dates

    def _match(
        self, captures: DataFrame, state: _StoredState, repair: bool, run_no: int | None
    ) -> DataFrame:
        """Assign runs to stored pages missing from the ledger. ``run_no`` applies only to pages in ``captures``."""
        pending_pages = (
            self._pages.read(state.dates)
            .select(*PAGE_COLUMNS)
            .join(state.entries, "capture_id", "anti")
        )
        if run_no is not None:
            return assign_pages_to_runs(
                state.entries,
                pending_pages.join(captures, "capture_id", "semi"),
                repair,
                run_no,
            )
        is_blocked = is_in_snapshots(state.foreign)
        assigned_pages = assign_pages_to_runs(
            state.entries, pending_pages.filter(~is_blocked), repair
        )
        return assigned_pages.unionByName(
            add_constant_columns(
                pending_pages.filter(is_blocked), reason=EXTERNAL_ROWS_REASON
            ),
            allowMissingColumns=True,
        )

    def _update(self, name: str, state: _StoredState, plan: _LoadPlan) -> None:
        """Build a history table's pending runs in one pass and drop the rows of the runs they supersede."""
        history = self._histories[name]
        quarantine = self._warehouse.quarantine(name)
        stored_runs = state.stored[name]
        valid_ids = (plan.runs.keys() - plan.redone) | {
            _default_run_id(date)
            for history_name, date in state.foreign
            if history_name == name
        }
        repair_dates = {
            date for run_id, date in stored_runs.items() if run_id not in valid_ids
        }
        required_ids = plan.new | {
            run_id for run_id, date in plan.runs.items() if date in repair_dates
        }
        pending_ids = (required_ids - stored_runs.keys()) | plan.redone
        dates = repair_dates | {plan.runs[run_id] for run_id in pending_ids}
        log.info("%s: %d of %d runs are due", name, len(pending_ids), len(plan.runs))
        if not dates:
            return
        run_captures = plan.matched.filter(col("run_id").isin(*pending_ids)).select(
            "capture_id", "run_id"
        )
        pages = materialize(
            self._pages.read(dates)
            .filter(feeds_histories(name))
            .join(run_captures, "capture_id")
        )
        new_rows = add_constant_columns(
            BUILDERS[name](pages, quarantine, by=("date", "run_id")), origin=FROM_PAGES
        )

        # Write rejected records before the history rows, so a stored run is never missing its quarantine records.
        record_run_id = resolve_run_id(
            get_json_object("record", "$.run_id").cast("long")
        )
        quarantine.carry_over(
            quarantine.by_date(history.spark)
            .read(dates)
            .filter(record_run_id.isin(*valid_ids - pending_ids))
        )
        quarantine.store(dates)
        if repair_dates:
            retained_rows = history.read(repair_dates).filter(
                resolve_run_id().isin(*valid_ids)
            )
            history.replace(
                retained_rows.unionByName(new_rows), repair_dates, origin=_RUNS_ORIGIN
            )
        if dates - repair_dates:
            history.append(
                filter_dates(new_rows, dates - repair_dates), origin=_RUNS_ORIGIN
            )

    def _hold_back(
        self, matched: DataFrame, dates: Dates, histories_with_rejects: set[str]
    ) -> None:
        """Quarantine the unassigned pages of ``histories_with_rejects`` and release pages that now have a run."""
        if histories_with_rejects:
            log.warning(
                "some pages for %s are held back in the quarantine",
                " and ".join(sorted(histories_with_rejects)),
            )
        for name in (*BUILDERS, NO_HISTORY):
            quarantine = self._warehouse.quarantine(f"{name}_held_back")
            quarantine_table = quarantine.by_date(self._warehouse.spark)
            if name in histories_with_rejects or quarantine_table.dates(dates):
                pages = matched.filter(target_history() == name)
                quarantine.add(
                    "page", pages.select(*PAGE_COLUMNS, "reason"), col("reason")
                )
                quarantine.carry_over(
                    quarantine_table.read(dates).join(matched, "capture_id", "anti")
                )
                quarantine.store(dates)


def with_run_ids(history: History) -> History:
    """Extend a history table's schema with the optional ``origin`` and ``run_id``, which whole-day loads omit."""
    return History(
        history.spark,
        history.path,
        extend_schema(history.schema, origin=TEXT, run_id=LONG),
    )


def _default_run_id(date: dt.date) -> int:
    """Return the id that :func:`~blendrank.plans.runs.resolve_run_id` assigns to a date's rows with no run id."""
    return (date - dt.date(1970, 1, 1)).days


def _get_run_ids_for_captures(matched: DataFrame, captures: DataFrame) -> set[int]:
    return {
        row.run_id
        for row in matched.join(captures, "capture_id", "semi")
        .select("run_id")
        .distinct()
        .collect()
    }
