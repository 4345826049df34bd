"""Persisted player summary and directory tables, so updates and dashboard requests avoid a full rebuild.

* The **summary** is a history table sorted by player name, so a trend query opens only that name's files. Each date
  partition records a write watermark for both source histories, and is rebuilt only when a later write changes it.
* The **roster** that the summary was joined to is stored alongside it. When a player's entries change, only that
  player's rows are rewritten, as a patch. Publishing the roster then switches readers from the old rows to the new: a
  row is visible if its ``revision`` matches that of its player's entries.
* The **directory** is also sorted by name. Its version is the number of the last summary write that it includes.

Each step derives its pending work from stored state, so an interrupted update can resume from any point. Requests are
read-only. If the tables are stale, requests compute the missing dates and players on the fly.
"""

import datetime as dt
import logging
import uuid
from functools import partial
from operator import gt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from blendrank.concurrency import run_concurrently
from blendrank.football import PLAYER_DATE_KEY, PLAYER_KEY
from blendrank.functions.dates import is_in_dates
from blendrank.jobs.name_ranges import NameRangeIndex
from blendrank.operators.columns import add_constant_columns
from blendrank.operators.joins import join_on, left_join_skewed
from blendrank.plans import upkeep
from blendrank.plans.dashboard import (
    DIRECTORY_COLUMNS,
    TREND_COLUMNS,
    join_projections,
    with_point_number,
)
from blendrank.plans.identity import (
    filter_by_player,
    roster_entries,
    with_roster_team,
    with_normalized_name,
)
from blendrank.plans.stored_summary import summary_by_name
from blendrank.schemas import BOOLEAN, LONG, PLAYER_SUMMARY, TEXT, extend_schema, schema
from blendrank.sources import files
from blendrank.sources.history import Dates, History, number_of, parse_origin
from blendrank.sources.scratch import (
    materialize,
    materialize_iteration_state,
    short_lived_tables,
)
from blendrank.sources.versioned import VersionedTable
from blendrank.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A date partition with more patches than this is rebuilt, which limits the number of files a request opens.
MAX_PATCHES = 16

_PATCH = "patch"

# ``is_lead`` flags one roster entry per player, and one summary row per ADP row after the roster join fans it out.
_METADATA_COLUMNS = {"is_lead": BOOLEAN, "revision": TEXT}
# ``was_listed`` is true if the same write contains an earlier row for the player.
_SUMMARY_SCHEMA = extend_schema(PLAYER_SUMMARY, **_METADATA_COLUMNS, was_listed=BOOLEAN)
_ROSTER_SCHEMA = schema(
    **dict.fromkeys([*PLAYER_KEY, "gsis_id"], TEXT),
    batch_no=LONG,
    is_gone=BOOLEAN,
    **_METADATA_COLUMNS,
)
_DIRECTORY_SCHEMA = schema(
    **{
        name: PLAYER_SUMMARY[name].dataType
        for name in ("gsis_id", *upkeep.LIST_COLUMNS)
    }
)


class DashboardTables:
    """Maintains the dashboard tables of one warehouse. Concurrent writers are not supported."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._root = f"{warehouse.root}/dashboard_tables"
        self._summary = History(self._spark, f"{self._root}/summary", _SUMMARY_SCHEMA)
        self._name_ranges = NameRangeIndex(self._summary, f"{self._root}/name_ranges")
        self._roster = VersionedTable(
            self._spark, f"{self._root}/roster", _ROSTER_SCHEMA
        )
        self._directory = VersionedTable(
            self._spark, f"{self._root}/directory", _DIRECTORY_SCHEMA
        )

    def update(self, roster: DataFrame | None = None) -> None:
        """Apply new and replaced history data. If ``roster`` is given, it fully replaces the stored roster."""
        self._update(
            None
            if roster is None
            else add_constant_columns(roster_entries(roster), batch_no=None)
        )

    def apply_batch(
        self,
        batch_no: int,
        adp: DataFrame | None = None,
        projections: DataFrame | None = None,
        new_entries: DataFrame | None = None,
        arranged: bool = False,
    ) -> None:
        """Write full snapshots to the histories, add entries to the roster, and :meth:`update`.

        A roster may contain exact duplicates, so a replayed batch can only be detected by ``batch_no``; it is skipped.
        Set ``arranged`` for snapshots that come straight from their build and can be written without another shuffle.
        """
        commit_marker = f"{self._root}/batches/{batch_no}"
        if files.exists(self._spark, commit_marker):
            return
        inputs = (self._warehouse.adp, adp), (self._warehouse.projections, projections)
        writes = [
            partial(history.replace, df, arranged=arranged)
            for history, df in inputs
            if df is not None
        ]
        run_concurrently(self._spark, *writes)
        entries = None
        if new_entries is not None:
            other_entries = self.entries().filter(~col("batch_no").eqNullSafe(batch_no))
            entries = other_entries.unionByName(
                add_constant_columns(roster_entries(new_entries), batch_no=batch_no)
            )
        self._update(entries)
        files.touch(self._spark, commit_marker)

    def stale_dates(self) -> list[dt.date]:
        """Return the dates on which the summary lags the histories, using metadata only."""
        origins = {
            date: parse_origin(paths[0])
            for date, paths in self._summary.pieces().items()
        }
        writes = self._last_writes()
        return [
            date
            for date in writes
            if any(map(gt, writes[date], map(int, origins.get(date, "0_0").split("_"))))
        ]

    def entries(self) -> DataFrame:
        """Return the stored roster, with the ``batch_no`` that added each entry."""
        return (
            self._roster.read()
            .filter("NOT is_gone")
            .select(*PLAYER_KEY, "gsis_id", "batch_no")
        )

    def summary(self, player: str | None = None) -> DataFrame:
        """Return the stored summary, optionally filtered to one player name (given without periods)."""
        roster = self._roster.read()
        paths_by_date = self._summary.pieces()
        player_filter = lit(True) if player is None else _matches_player(player)
        patched_paths = [
            path for paths in paths_by_date.values() if len(paths) > 1 for path in paths
        ]
        df = self._read(
            [paths[0] for paths in paths_by_date.values() if len(paths) == 1], player
        )
        if patched_paths:
            lead_entries = roster.filter(
                player_filter & expr("is_lead AND revision IS NOT NULL")
            )
            revisions = materialize_iteration_state(
                lead_entries.selectExpr(*PLAYER_KEY, "revision AS current")
            )
            joined_df = join_on(
                self._read(patched_paths, player), revisions, PLAYER_KEY, "left"
            )
            df = df.union(joined_df.filter("revision <=> current").drop("current"))
        return df.drop(*_METADATA_COLUMNS, "was_listed")

    def player_trend(self, player: str, roster: DataFrame | None = None) -> DataFrame:
        """Return a player name's chart points for the current histories and ``roster`` (default: the stored one)."""
        stale_dates = self.stale_dates()
        columns = ["index", "team", "position", *TREND_COLUMNS]
        if stale_dates or roster is not None:
            listed = self._list_rows(but=stale_dates, player=player).select(*columns)
            if stale_dates:
                adp, projections = (
                    filter_by_player(df, player) for df in self._snapshots(stale_dates)
                )
                listed = listed.union(
                    with_roster_team(
                        join_projections(adp, projections.select(*PLAYER_DATE_KEY))
                    )[columns]
                )
            entries = self.entries() if roster is None else roster_entries(roster)
            df = left_join_skewed(
                listed, entries.filter(_matches_player(player)), PLAYER_KEY
            )
        else:
            df = self.summary(player)
        return with_point_number(df.select("index", *TREND_COLUMNS)).select(
            "point_no", *TREND_COLUMNS
        )

    def player_directory(self, roster: DataFrame | None = None) -> DataFrame:
        """Return the directory for the current histories and ``roster`` (default: the stored one)."""
        entries, changed_players = self.entries(), None
        if roster is not None:
            entries = roster_entries(roster)
            changed_players = self._revised_by(roster_entries(roster))
        return self._advanced_directory(
            entries, self.stale_dates(), changed_players
        ).select(*DIRECTORY_COLUMNS)

    def superseded(self) -> list[str]:
        """Return the summary folders superseded by a rebuild, which an operator may delete."""
        return self._summary.superseded()

    def _update(self, entries: DataFrame | None) -> None:
        with short_lived_tables():
            if (
                entries is not None
                and (changed_players := self._revised_by(entries)) is not None
            ):
                self._revise(
                    entries.withColumn("batch_no", col("batch_no").cast(LONG)),
                    changed_players,
                )
            dates_to_compact = [
                date
                for date, paths in self._summary.pieces().items()
                if len(paths) > 1 + MAX_PATCHES
            ]
            if pending_dates := {*self.stale_dates(), *dates_to_compact}:
                self._rebuild(pending_dates)
            run_concurrently(
                self._spark, self._publish_directory, self._name_ranges.update
            )

    def _publish_directory(self) -> None:
        last_write = max(
            (number_of(paths[-1]) for paths in self._summary.pieces().values()),
            default=-1,
        )
        if last_write > self._directory.version():
            directory = materialize(self._advanced_directory(self.entries()))
            self._directory.publish(directory.orderBy("player", "gsis_id"), last_write)

    def _revise(self, entries: DataFrame, changed_players: DataFrame) -> None:
        """Patch the changed players' rows, using the summary itself as the source, and publish their roster entries."""
        # Revision IDs are never reused, so a patch from an attempt that failed before publishing stays invisible.
        revision = uuid.uuid4().hex if self._summary.dates() else None
        updates = materialize(
            add_constant_columns(
                upkeep.build_roster_updates(entries, changed_players),
                revision=lit(revision).cast(TEXT),
            )
        )
        if revision:
            patch = _join_and_sort(
                upkeep.filter_by_players(self._list_rows(), changed_players), updates
            )
            self._summary.append(patch, origin=_PATCH, arranged=True)
        unchanged = join_on(self._roster.read(), changed_players, PLAYER_KEY, "anti")
        self._roster.publish(
            unchanged.unionByName(updates).orderBy(*PLAYER_KEY, "gsis_id")
        )

    def _rebuild(self, dates: Dates) -> None:
        log.info("summary: %d dates are due", len(dates))
        origin = "_".join(
            str(max(counts)) for counts in zip(*self._last_writes().values())
        )
        entries = self._roster.read().select(*PLAYER_KEY, "gsis_id", *_METADATA_COLUMNS)
        df = summary_by_name(*self._snapshots(dates), entries).fillna({"is_lead": True})
        self._summary.replace(
            df.sortWithinPartitions("date", "player", "index"),
            dates,
            origin,
            arranged=True,
        )

    def _advanced_directory(
        self,
        entries: DataFrame,
        stale_dates: Dates = (),
        changed_players: DataFrame | None = None,
    ) -> DataFrame:
        """Return the stored directory updated with newer summary writes, ``stale_dates`` and ``changed_players``."""
        version = self._directory.version()
        directory = self._directory.read()
        paths_by_date = self._summary.pieces()
        new_writes = [
            (date, path)
            for date in paths_by_date
            for path in paths_by_date[date]
            if number_of(path) > version
        ]
        if not new_writes and not stale_dates and changed_players is None:
            return directory
        rebuilt_dates = {
            *stale_dates,
            *(date for date, path in new_writes if parse_origin(path) != _PATCH),
        }
        patched_players = self._read(
            [path for _, path in new_writes if parse_origin(path) == _PATCH]
        ).select(*PLAYER_KEY)
        players = materialize_iteration_state(
            (
                patched_players
                if changed_players is None
                else patched_players.union(changed_players)
            ).distinct()
        )
        pending_df = with_roster_team(
            with_normalized_name(self._warehouse.adp.read(stale_dates))
        )
        stored_df = self._list_rows(but=stale_dates)
        if (
            not stale_dates
            and len(
                {
                    number_of(path)
                    for _, path in new_writes
                    if parse_origin(path) != _PATCH
                }
            )
            == 1
        ):
            # No date of the last build is superseded, so only a player's earliest rows in it can be an ID's first row.
            stored_df = stored_df.filter(
                ~(is_in_dates(rebuilt_dates) & col("was_listed").eqNullSafe(True))
            )
        listed = stored_df.select(*upkeep.LIST_COLUMNS).union(
            pending_df.select(*upkeep.LIST_COLUMNS)
        )
        return upkeep.update_directory(
            directory,
            listed,
            entries.select(*PLAYER_KEY, "gsis_id"),
            rebuilt_dates,
            players,
        )

    def _revised_by(self, entries: DataFrame) -> DataFrame | None:
        changed_players = materialize_iteration_state(
            upkeep.find_changed_players(self.entries(), entries)
        )
        return None if changed_players.isEmpty() else changed_players

    def _list_rows(self, but: Dates = (), player: str | None = None) -> DataFrame:
        """Return the summary rows as they were before the roster join. Patches do not affect them."""
        base_paths = [
            paths[0]
            for date, paths in self._summary.pieces().items()
            if date not in but
        ]
        return (
            self._read(base_paths, player)
            .filter("is_lead")
            .drop("gsis_id", *_METADATA_COLUMNS)
        )

    def _read(self, paths: list[str], player: str | None = None) -> DataFrame:
        if player is not None:
            return self._read(self._name_ranges.paths(paths, player)).filter(
                _matches_player(player)
            )
        return files.read_parquet_folders(
            self._spark, paths, _SUMMARY_SCHEMA, basePath=self._summary.path
        )

    def _snapshots(self, dates: Dates) -> tuple[DataFrame, DataFrame]:
        return self._warehouse.adp.read(dates), self._warehouse.projections.read(dates)

    def _last_writes(self) -> dict[dt.date, tuple[int, int]]:
        """Map each ADP date to both histories' write counts as of their last change to that date."""
        listings = self._warehouse.adp.pieces(), self._warehouse.projections.pieces()
        return {
            date: tuple(
                number_of(listing[date][-1]) + 1 if date in listing else 0
                for listing in listings
            )
            for date in listings[0]
        }


def _matches_player(player: str) -> Column:
    return col("player") == lit(player)


def _join_and_sort(listed: DataFrame, entries: DataFrame) -> DataFrame:
    """Join to the roster and range-partition by date and name. Extra sort keys let a skewed name span several files."""
    df = left_join_skewed(
        listed, entries.select(*PLAYER_KEY, "gsis_id", *_METADATA_COLUMNS), PLAYER_KEY
    ).fillna({"is_lead": True})
    return df.withColumn("source", spark_partition_id()).orderBy(
        "date", "player", "index", "source"
    )
