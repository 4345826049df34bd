"""Test the incrementally maintained summary and directory tables against a full rebuild."""

import random
import re
from itertools import pairwise
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from blendrank import schemas
from blendrank.football import PLAYER_KEY
from blendrank.jobs import dashboard_tables
from blendrank.jobs.dashboard_tables import DashboardTables
from blendrank.jobs.name_ranges import NameRangeIndex
from blendrank.jobs.serve import StoredDashboard
from blendrank.plans import upkeep
from blendrank.sources import files
from blendrank.sources.warehouse import Warehouse
from tests import builders as b
from tests.compare import assert_rows_equal
from tests.side_by_side import run_checks_concurrently

SUMMARY_COLUMNS = ("date", "index", *PLAYER_KEY, "adp", "ints_dk", "gsis_id")


def make_snapshot(day: int, *names: str | None) -> list[dict]:
    base_row = {
        "team": "Buf",
        "position": "WR",
        "date": b.day(day),
        "ints_dk": float(day),
    }
    return [
        base_row | {"index": index, "player": name, "adp": 10.0 * day + index}
        for index, name in enumerate(names)
    ]


def build_expected_summary(
    adp: list[dict], projections: list[dict], roster: list[dict]
) -> list[tuple]:
    def get_join_key(row: dict, name_col: str, *other_cols: str) -> tuple:
        return row[name_col] and row[name_col].replace(".", ""), *(
            row[col] for col in other_cols
        )

    summary = []
    for row in adp:
        name, team, position, date = adp_key = get_join_key(row, *PLAYER_KEY, "date")
        player_key = name, team and team.upper(), position
        values = [
            projection["ints_dk"]
            for projection in projections
            if get_join_key(projection, *PLAYER_KEY, "date") == adp_key
        ] or [None]
        ids = [
            entry["gsis_id"]
            for entry in roster
            if get_join_key(entry, "display_name", "team_abbr", "position")
            == player_key
        ]
        summary += [
            (date, row["index"], *player_key, row["adp"], x, gsis_id)
            for x in values
            for gsis_id in ids or [None]
        ]
    return sorted(summary, key=lambda row: row[:2])


def assert_query_results(
    tables: DashboardTables, summary: list[tuple], player: str, roster_df=None
) -> None:
    first_row_by_id = {
        gsis_id: (gsis_id, *row[2:5], row[0], row[5])
        for *row, gsis_id in reversed(summary)
    }
    assert_rows_equal(tables.player_directory(roster_df), first_row_by_id.values())
    points = [(row[0], row[5]) for row in summary if row[2] == player]
    trend_df = tables.player_trend(player, roster_df).select("point_no", "date", "adp")
    assert_rows_equal(
        trend_df, [(point_no, *point) for point_no, point in enumerate(points, 1)]
    )


class DashboardHarness:
    """Wrap a warehouse and its dashboard tables, tracking their inputs in lists to compute expected results."""

    def __init__(self, spark, warehouse_dir):
        self.spark = spark
        self.warehouse = Warehouse(spark, str(warehouse_dir))
        self.days, self.entries = {}, []

    @property
    def tables(self) -> DashboardTables:
        return DashboardTables(self.warehouse)

    @property
    def roster(self):
        return b.make_df(self.spark, self.entries, schemas.PLAYERS)

    def store(self, day: int, adp: list[dict], projections: list[dict] = ()) -> None:
        for history, rows, previous_rows in zip(
            (self.warehouse.adp, self.warehouse.projections),
            (adp, projections),
            self.days.get(day, ((), ())),
        ):
            if rows != previous_rows:
                history.replace(
                    b.make_df(self.spark, rows, history.schema), [b.day(day)]
                )
        self.days[day] = adp, projections

    def expected(self) -> list[tuple]:
        return build_expected_summary(
            *(
                [row for snapshots in self.days.values() for row in snapshots[i]]
                for i in (0, 1)
            ),
            self.entries,
        )

    def update_and_check(self, player: str = "Ann") -> None:
        self.tables.update(self.roster)
        assert_rows_equal(
            self.tables.summary().select(*SUMMARY_COLUMNS), self.expected()
        )
        assert all(
            "/directory/" in path
            for path in self.tables.player_directory().inputFiles()
        )
        assert_query_results(self.tables, self.expected(), player)


@pytest.fixture
def site(spark, tmp_path) -> DashboardHarness:
    return DashboardHarness(spark, tmp_path)


def test_incremental_updates_match_full_rebuild(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dashboard_tables, "MAX_PATCHES", 2)
    monkeypatch.setattr(upkeep, "MAX_NAMES_IN_SCAN", 2)

    def check(seed: int) -> None:
        rng = random.Random(seed)
        harness = DashboardHarness(spark, tmp_path / str(seed))
        names = ["A.J. Fox", "AJ Fox", "Bo", "Cy", None]
        teams = ["Buf", "BUF", None]

        def make_random_rows(day: int) -> list[dict]:
            return [
                row | {"team": rng.choice(teams)}
                for row in make_snapshot(day, *rng.choices(names, k=6))
            ]

        for day in rng.choices([1, 2, 3], k=4):
            harness.store(day, make_random_rows(day), make_random_rows(day))
            harness.entries = [entry for entry in harness.entries if rng.random() < 0.7]
            for name in rng.choices(names, k=2):
                entry = b.make_roster_entry(
                    name, rng.choice(["1", "2", "3", None]), rng.choice(teams[1:])
                )
                harness.entries += [entry] * rng.randint(1, 2)
            assert_query_results(
                harness.tables, harness.expected(), "AJ Fox", harness.roster
            )
            harness.update_and_check("AJ Fox")

    run_checks_concurrently(check, [(1,), (2,), (3,)])


def test_directory_uses_next_row_when_first_row_for_id_is_removed(site):
    for day, names in {1: ["Ann", "Cy"], 2: ["Bo"], 3: ["Ann", "Di"]}.items():
        site.store(day, make_snapshot(day, *names))
    site.entries = [b.make_roster_entry("Ann", "1"), b.make_roster_entry("Bo", "1")]
    site.update_and_check()
    # Bo now has the earliest row with ID 1, and Di the earliest with a null ID.
    site.entries = [
        b.make_roster_entry("Ann", "2"),
        b.make_roster_entry("Bo", "1"),
        b.make_roster_entry("Cy", "3"),
    ]
    site.update_and_check()
    site.store(1, [])
    site.update_and_check()


def test_update_writes_only_affected_dates_and_players(site):
    def get_summary_files() -> set[str]:
        return set(site.tables.summary().inputFiles())

    def update_and_get_written_names() -> list[str]:
        files_before = get_summary_files()
        site.tables.update(site.roster)
        assert files_before <= get_summary_files()
        return sorted(
            name
            for path in get_summary_files() - files_before
            for name in names_in(path)
        )

    for day in (1, 2):
        site.store(day, make_snapshot(day, "Ann", "Bo", "Cy"))
    assert (
        len(update_and_get_written_names()) == 6
        and update_and_get_written_names() == []
    )
    site.store(3, make_snapshot(3, "Ann", "Di"))
    assert update_and_get_written_names() == ["Ann", "Di"]
    site.entries = [b.make_roster_entry("B.o", "2")]
    assert update_and_get_written_names() == ["Bo", "Bo"]


def names_in(uri: str) -> list[str]:
    return pq.ParquetFile(urlparse(uri).path).read(["player"])["player"].to_pylist()


def test_player_queries_push_down_name_filter_and_skip_processed_history(
    spark, tmp_path, capsys
):
    def get_scans(df) -> list[tuple[str, str]]:
        df.explain("formatted")
        return re.findall(
            r"Location: (.*)\n(?:PartitionFilters.*\n)?(PushedFilters.*)?",
            capsys.readouterr().out,
        )

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    harness = DashboardHarness(session, tmp_path)
    harness.store(1, make_snapshot(1, *(f"P. {i * 37 % 400}" for i in range(400))))
    harness.entries = [
        b.make_roster_entry("P 7", "ID-7"),
        b.make_roster_entry("New", "ID-8"),
    ]
    harness.tables.update(harness.roster)
    dashboard = StoredDashboard(harness.warehouse)
    names_by_file = sorted(map(names_in, harness.tables.summary().inputFiles()))
    assert len(names_by_file) > 4 and all(
        prev <= curr for prev, curr in pairwise(sum(names_by_file, []))
    )
    for result_df, table in (
        (dashboard.player_trend("P 7"), "summary"),
        (dashboard.lookup_player_ids(["P 7"]), "directory"),
    ):
        ((location, filters),) = get_scans(result_df)
        assert (
            f"dashboard_tables/{table}" in location and "EqualTo(player,P 7)" in filters
        )

    harness.store(2, make_snapshot(2, "New", "P.. 7"))
    # Corrupt the history files for the first date so that any read of them fails.
    for path in harness.warehouse.adp.read([b.day(1)]).inputFiles():
        with open(urlparse(path).path, "wb") as file:
            file.write(b"no longer Parquet")
    assert_rows_equal(
        dashboard.player_trend("P 7").select("date"), [(b.day(1),), (b.day(2),)]
    )
    assert_rows_equal(
        dashboard.lookup_player_ids(["New", "P 7"]),
        [("New", 1, "ID-8"), ("P 7", 1, "ID-7")],
    )


def test_player_trend_prunes_files_without_losing_rows(spark, tmp_path, monkeypatch):
    def assert_trends() -> None:
        for player in ("P 7", "P 250", "Nobody"):
            points = [
                (row[0], row[5]) for row in harness.expected() if row[2] == player
            ]
            assert_rows_equal(
                harness.tables.player_trend(player).select("date", "adp"), points
            )

    def get_player_files(player: str) -> set[str]:
        return {
            path
            for path in harness.tables.summary().inputFiles()
            if player in names_in(unquote(path))
        }

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    harness = DashboardHarness(session, tmp_path / "with a blank")
    names = [None, *["P 250"] * 100, *(f"P {i}" for i in range(200))]
    harness.store(1, make_snapshot(1, *names))
    harness.tables.update(harness.roster)
    assert (
        len(harness.tables.summary().inputFiles())
        > len(get_player_files("P 250"))
        > len(get_player_files("P 7"))
        == 1
    )
    for player in ("P 7", "P 250", "Nobody"):
        assert set(
            harness.tables.player_trend(player).inputFiles()
        ) == get_player_files(player)

    harness.store(2, make_snapshot(2, *names))
    harness.entries = [b.make_roster_entry("P 7", "1"), b.make_roster_entry("P 7", "2")]
    with monkeypatch.context() as patch:
        patch.setattr(NameRangeIndex, "update", lambda self: None)
        harness.tables.update(harness.roster)
    assert_trends()
    harness.tables.update()
    assert_trends()
    assert {
        path
        for path in harness.tables.summary("P 7").inputFiles()
        if "/summary/" in path
    } == get_player_files("P 7")


def test_interrupted_or_replayed_batch_is_applied_exactly_once(
    spark, tmp_path, monkeypatch
):
    original_touch = files.touch
    failing_prefixes = set()

    def fail_once(session, path):
        for prefix in [
            prefix for prefix in list(failing_prefixes) if path.startswith(prefix)
        ]:
            failing_prefixes.remove(prefix)
            raise ConnectionError("cluster lost")
        original_touch(session, path)

    def make_batch(day: int, entries: list[dict]) -> dict:
        rows = make_snapshot(day, "Ann", "Bo")
        tables = (
            (rows, schemas.ADP_HISTORY),
            (rows, schemas.PROJECTIONS_HISTORY),
            (entries, schemas.PLAYERS),
        )
        return dict(
            zip(
                ["adp", "projections", "new_entries"],
                (b.make_df(spark, *table) for table in tables),
            )
        )

    first_entries = [b.make_roster_entry("Ann", "1")]
    second_entries = [b.make_roster_entry("Ann", "1"), b.make_roster_entry("Bo", "2")]
    rows = make_snapshot(1, "Ann", "Bo") + make_snapshot(2, "Ann", "Bo")

    def check(failing_table: str) -> None:
        harness = DashboardHarness(spark, tmp_path / failing_table)
        harness.tables.apply_batch(1, **make_batch(2, first_entries))
        failing_prefixes.add(
            f"{harness.warehouse.root}/dashboard_tables/{failing_table}"
        )
        with pytest.raises(ConnectionError):
            harness.tables.apply_batch(2, **make_batch(1, second_entries))
        assert harness.tables.summary("Bo").filter("day(date) = 2").count() == 1
        for batch_no, day, entries in (
            (2, 1, second_entries),
            (2, 1, second_entries),
            (1, 2, first_entries),
        ):
            harness.tables.apply_batch(batch_no, **make_batch(day, entries))
        assert_rows_equal(
            harness.tables.summary().select(*SUMMARY_COLUMNS),
            build_expected_summary(rows, rows, first_entries + second_entries),
        )
        assert_query_results(
            harness.tables,
            build_expected_summary(rows, rows, first_entries + second_entries),
            "Ann",
        )

    monkeypatch.setattr(files, "touch", fail_once)
    run_checks_concurrently(
        check, [("summary",), ("roster",), ("directory",), ("batches",)]
    )


def test_stored_summary_has_all_columns(site):
    assert (
        site.tables.summary().schema.names == schemas.PLAYER_SUMMARY.names
        and len(schemas.PLAYER_SUMMARY) == 29
    )
    site.update_and_check()
