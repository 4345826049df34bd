"""Tests for batch job failure recovery, idempotency and late-arriving data."""

import datetime as dt

import pytest

from blendrank import schemas
from blendrank.functions.dates import is_loaded_after_snapshot_date
from blendrank.jobs import repairs, runs, upserts
from blendrank.jobs.backfill import backfill_adp, backfill_projections
from blendrank.jobs.compaction import compact
from blendrank.jobs.ingest import ingest, run_daily_ingest
from blendrank.jobs.refresh import refresh_dashboard
from blendrank.plans.captures import collection_runs
from blendrank.queries import sql
from blendrank.queries.catalog import QUERIES
from blendrank.queries.dashboard import FEATURED_PLAYER
from blendrank.sources.history import History
from blendrank.sources.quarantine import Quarantine
from blendrank.sources.saved_pages import write_saved_pages
from blendrank.sources.tables import Tables
from blendrank.sources.warehouse import HISTORY_TABLES, Warehouse
from tests import builders as b
from tests.compare import assert_matches_sql, assert_rows_equal


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def make_daily_captures(day: int) -> list[dict]:
    return [
        b.make_capture(
            "lines", b.card("Player 1", "Over 7.5") + b.card(None), day, "Ints"
        ),
        b.make_capture("baseline", b.render_baseline_page(), day),
        b.make_capture("adp", b.render_adp_page().replace(">25.5<", ">--<", 1), day),
    ]


def test_ingest_resumes_after_partial_write_without_duplicates(
    spark, tmp_path, warehouse, monkeypatch
):
    captures_path = Tables(
        spark,
        b.write_tables(
            tmp_path, page_captures=make_daily_captures(1) + make_daily_captures(2)
        ),
    ).path("page_captures")
    original_append = History.append

    def fail_on_adp_append(history, df, **options):
        if history.path == warehouse.adp.path:
            raise ConnectionError("cluster lost")
        original_append(history, df, **options)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(History, "append", fail_on_adp_append)
        run_daily_ingest(spark, captures_path, warehouse.root)
    initial_files = set(warehouse.projections.read().inputFiles())
    assert initial_files and warehouse.adp.read().isEmpty()

    for _ in range(2):
        run_daily_ingest(spark, captures_path, warehouse.root)
        assert (warehouse.projections.read().count(), warehouse.adp.read().count()) == (
            100,
            98,
        )
    assert set(warehouse.projections.read().inputFiles()) == initial_files
    assert_rows_equal(
        warehouse.refused().groupBy("reason").count(),
        [("no player", 2), ("adp is not a number", 2)],
    )


def test_ingest_retry_recovers_from_failed_quarantine_write(
    spark, warehouse, monkeypatch
):
    captures_df = b.make_df(spark, make_daily_captures(1)[2:], schemas.PAGE_CAPTURES)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Quarantine, "store", lambda *_: 1 / 0)
        ingest(captures_df, warehouse)
    ingest(captures_df, warehouse)
    assert (warehouse.adp.read().count(), warehouse.refused().count()) == (49, 1)


def test_html_ingest_loads_and_overwrites_selected_dates(spark, tmp_path, warehouse):
    pages_dir = str(tmp_path / "pages")
    write_saved_pages(
        b.make_df(
            spark,
            make_daily_captures(1)[:2] + make_daily_captures(2)[1:2],
            schemas.PAGE_CAPTURES,
        ),
        pages_dir,
    )
    run_daily_ingest(spark, pages_dir, warehouse.root, [b.day(2)], "html")
    assert_rows_equal(
        warehouse.projections.read().select("date", "ints_dk").distinct(),
        [(b.day(2), None)],
    )

    write_saved_pages(
        b.make_df(spark, make_daily_captures(2)[:1], schemas.PAGE_CAPTURES), pages_dir
    )
    run_daily_ingest(spark, pages_dir, warehouse.root, [b.day(2)], "html", replace=True)
    assert_rows_equal(
        warehouse.projections.read().groupBy("ints_dk").count(), [(None, 49), (7.5, 1)]
    )


def test_incremental_ingest_of_late_pages_matches_full_load(
    spark, medium_dir, tmp_path, warehouse
):
    captures_df = Tables(spark, medium_dir).page_captures
    full_load_warehouse = Warehouse(spark, str(tmp_path / "at_once"))
    ingest(captures_df.filter(~is_loaded_after_snapshot_date()), warehouse)
    n_on_time = warehouse.projections.read().count()
    ingest(captures_df, warehouse)
    ingest(captures_df, full_load_warehouse)
    assert n_on_time < full_load_warehouse.projections.read().count()
    for name in HISTORY_TABLES:
        assert_rows_equal(
            warehouse.history(name).read(),
            full_load_warehouse.history(name).read().collect(),
        )
    assert_rows_equal(warehouse.refused(), full_load_warehouse.refused().collect())


def test_row_and_page_loads_do_not_overwrite_each_other_by_default(spark, warehouse):
    late_rows = [b.make_baseline_row("Ann", on=day, delay_hours=48) for day in (1, 2)]
    pages = [
        b.make_capture("baseline", b.render_baseline_page(), day) for day in (1, 2)
    ]
    empty_lines_df = b.make_df(spark, [], schemas.PROP_LINES)
    captures_df = b.make_df(spark, pages, schemas.PAGE_CAPTURES)
    backfill_projections(
        empty_lines_df, b.make_df(spark, late_rows[:1], schemas.BASELINE_RAW), warehouse
    )
    ingest(captures_df, warehouse)
    restated_dates = repairs.restate_late_projections(
        empty_lines_df, b.make_df(spark, late_rows, schemas.BASELINE_RAW), warehouse
    )
    assert restated_dates == [b.day(1)]
    assert_rows_equal(
        warehouse.projections.read().groupBy("date").count(),
        [(b.day(1), 1), (b.day(2), 50)],
    )
    assert_rows_equal(
        warehouse.refused().select("kind", "capture_id"),
        [("page", pages[0]["capture_id"])],
    )

    ingest(captures_df, warehouse, replace=True)
    assert warehouse.projections.read().count() == 100 and warehouse.refused().isEmpty()


def test_second_run_on_same_date_is_appended_exactly_once(spark, warehouse):
    first_run = [
        b.make_capture("adp", b.render_adp_page()),
        b.make_capture("baseline", b.render_baseline_page(), minute=120),
    ]
    second_run = [
        b.make_capture("adp", b.render_adp_page(), minute=240.01),
        b.make_capture("baseline", b.render_baseline_page(), minute=241),
    ]
    second_run.append(
        b.make_capture("lines", b.card("Player 1", "Over 7.5"), 1, "Ints", minute=242)
    )
    captures_df = b.make_df(
        spark, first_run + second_run + second_run, schemas.PAGE_CAPTURES
    )
    runs.ingest_runs(captures_df, warehouse, [1])
    initial_files = set(warehouse.adp.read().inputFiles())
    runs.ingest_runs(captures_df, warehouse)
    runs.add_run(
        b.make_df(spark, second_run, schemas.PAGE_CAPTURES), warehouse, run_no=2
    )
    assert initial_files < set(warehouse.adp.read().inputFiles())

    assert compact(warehouse.adp) == [b.day(1)]
    adp_df, projections_df = (
        runs.RunLedger(warehouse).rows(name) for name in ("adp", "projections")
    )
    assert_rows_equal(
        adp_df.select("run_no", "index"),
        [(run_no, index) for run_no in (1, 2) for index in range(50)],
    )
    assert_rows_equal(
        projections_df.groupBy("run_no", "ints_dk").count(),
        [(1, None, 50), (2, None, 49), (2, 7.5, 1)],
    )


def test_collection_runs_split_on_gaps_over_two_hours(spark, medium_dir):
    reference_sql = """
    WITH paused AS (
        SELECT date, captured_at,
            captured_at > lag(captured_at) OVER (PARTITION BY date ORDER BY captured_at) + INTERVAL 2 HOUR AS starts
        FROM page_captures
    ), numbered AS (
        SELECT *, 1 + count(*) FILTER (starts) OVER (PARTITION BY date ORDER BY captured_at) AS run_no FROM paused
    )
    SELECT date, run_no, min(captured_at) AS first, max(captured_at) AS last FROM numbered GROUP BY ALL
    """
    assert_matches_sql(
        collection_runs(Tables(spark, medium_dir).page_captures),
        reference_sql,
        medium_dir,
    )


def test_compaction_preserves_rows_even_when_interrupted(spark, tmp_path, monkeypatch):
    history = History(spark, str(tmp_path), schemas.PROP_LINES)
    duplicate_rows = [b.line("Ann", "Ints", " 1", on=1)] * 200
    for batch in (duplicate_rows, duplicate_rows, [b.line(None, "Ints", None, on=2)]):
        history.append(b.make_df(spark, batch, schemas.PROP_LINES))
    expected_rows = history.read().collect()
    untouched_partition = history.pieces()[b.day(2)]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(History, "_mark_complete", lambda *_: 1 / 0)
        compact(history)
    assert_rows_equal(history.read(), expected_rows)

    assert compact(history) == [b.day(1)] and compact(history) == []
    assert (
        len(history.read([b.day(1)]).inputFiles()) == 1
        and history.pieces()[b.day(2)] == untouched_partition
    )
    assert history.superseded() == []
    assert_rows_equal(history.read(), expected_rows)

    history.append(b.make_df(spark, duplicate_rows, schemas.PROP_LINES))
    assert compact(history, target_file_bytes=1_500) == [b.day(1)]
    assert (
        len(history.read([b.day(1)]).inputFiles()) > 1 and history.read().count() == 601
    )


def test_dashboard_is_served_from_warehouse_without_raw_tables(
    spark, tmp_path, warehouse
):
    data_dir = str(tmp_path / "only_the_roster")
    b.make_df(
        spark, [b.make_roster_entry("Player 1", "ID-1")], schemas.PLAYERS
    ).write.parquet(f"{data_dir}/players.parquet")

    def run_query(name: str, **parameters):
        return QUERIES[name](spark, data_dir, warehouse=warehouse.root, **parameters)

    backfill_adp(
        b.make_df(spark, [b.adp_row("Player 1", "7")], schemas.ADP_RAW), warehouse
    )
    assert_rows_equal(run_query("adp_board").select("adp"), [(7.0,)])
    ingest(b.make_df(spark, make_daily_captures(2), schemas.PAGE_CAPTURES), warehouse)
    trend_df = run_query("player_trend", player="Player 1").select(
        "point_no", "date", "adp"
    )
    assert_rows_equal(trend_df, [(1, b.day(1), 7.0), (2, b.day(2), 1.5)])
    assert_rows_equal(
        run_query("board_search", texts=["ER 17"]).select("player"), [("Player 17",)]
    )
    # The only player with a blended projection sorts first, followed by the highest baseline projection.
    assert_rows_equal(
        run_query("board_sorted_page", page=2, page_size=1).select("place", "player"),
        [(2, "Player 49")],
    )
    assert_rows_equal(
        run_query("lookup_player_ids", players=["Player 1"]), [("Player 1", 1, "ID-1")]
    )


def test_dashboard_session_includes_dates_from_row_and_page_loads(spark, tmp_path):
    adp_html = b.render_adp_page().replace("Player 0", FEATURED_PLAYER)
    # All raw rows for day 2 are quarantined, so stored rows take precedence over pages only on day 1.
    rows = [
        b.adp_row(FEATURED_PLAYER, "7", on=1),
        b.adp_row(FEATURED_PLAYER, "--", on=2),
    ]
    data_dir = b.write_tables(
        tmp_path,
        adp_raw=rows,
        page_captures=[b.make_capture("adp", adp_html, day) for day in (1, 2, 3)],
    )
    trend_df = QUERIES["serve_stored_dashboard"](spark, data_dir).filter(
        "request = 'player_trend'"
    )
    assert_rows_equal(
        trend_df.select("point_no", "date", "adp"),
        [(1, b.day(1), 7.0), (2, b.day(2), 1.5), (3, b.day(3), 1.5)],
    )


def test_rerun_overwrites_snapshot_even_without_valid_rows(spark, warehouse):
    rows = [b.adp_row("Ann", "1", day) for day in (1, 2, 3)]
    rows += [b.adp_row("Bo", "2", 2, minute=90), b.adp_row("Bo", "--", 3, minute=90)]
    adp_raw_df = b.make_df(spark, rows, schemas.ADP_RAW)
    backfill_adp(adp_raw_df, warehouse)
    for _ in range(2):
        assert repairs.replace_rerun_snapshots(adp_raw_df, warehouse) == [
            b.day(2),
            b.day(3),
        ]
        assert_rows_equal(
            warehouse.adp.read().select("date", "player", "index"),
            [(b.day(1), "Ann", 0), (b.day(2), "Bo", 0)],
        )


def test_rebuilding_snapshot_replaces_its_quarantined_rows(spark, warehouse):
    rows = [b.adp_row("Ann", "--", day) for day in (1, 2, 3)]
    rows += [b.adp_row("Ann", "4", 2, minute=90), b.adp_row("Ann", "--", 3, minute=90)]
    adp_raw_df = b.make_df(spark, rows, schemas.ADP_RAW)
    backfill_adp(adp_raw_df, warehouse)
    repairs.replace_rerun_snapshots(adp_raw_df, warehouse)
    assert_rows_equal(warehouse.refused().select("date"), [(b.day(1),), (b.day(3),)])


def test_dashboard_refresh_overwrites_published_tables(spark, tmp_path, warehouse):
    roster_path = Tables(
        spark, b.write_tables(tmp_path, players=[b.make_roster_entry("Ann", "ID-1")])
    ).path("players")
    for day in (1, 2):
        backfill_adp(
            b.make_df(spark, [b.adp_row("Ann", str(day), day)], schemas.ADP_RAW),
            warehouse,
        )
        published_tables = refresh_dashboard(
            spark, warehouse.root, roster_path, str(tmp_path / "dashboard")
        )
    assert {
        name: sorted(row.date.day for row in table.read().collect())
        for name, table in published_tables.items()
    } == {
        "projections_board": [],
        "adp_board": [2],
        "player_summary": [1, 2],
        "player_directory": [1],
    }


def test_weekly_upserts_resume_and_ignore_stale_updates(spark, tmp_path):
    prop_lines = [
        b.line("Ann", "Ints", "1", on=1),
        b.line("Bo", "Ints", "5", on=1),
        b.line("Ann", "Ints", "2", on=5),
        b.line("Ann", "Ints", "0", on=6),
        b.line("Ann", "Ints", "9", on=2, delay_hours=300),
        b.line("Bo", "Ints", "OFF", on=20),
    ]
    # The first batch ends midweek.
    for n_arrived, expected_ann_line in ((3, 2.0), (6, 0.0), (6, 0.0)):
        table = upserts.current_lines_table(spark, str(tmp_path))
        upserts.merge_lines_by_week(
            b.make_df(spark, prop_lines[:n_arrived], schemas.PROP_LINES), table
        )
        assert_rows_equal(
            table.read().select("player", "line"),
            [("Ann", expected_ann_line), ("Bo", 5.0)],
        )
    upserts.merge_lines(b.make_df(spark, prop_lines[:3], schemas.PROP_LINES), table)
    assert_rows_equal(
        table.read().select("player", "line"), [("Ann", 0.0), ("Bo", 5.0)]
    )


def test_weekly_upserts_are_independent_of_batch_boundaries(spark, tmp_path):
    # The first two rows share a load timestamp; the third was loaded weeks earlier.
    prop_lines = [
        b.line("Ann", "Ints", "1", on=20),
        b.line("Bo", "Ints", "2", on=20),
        b.line("Cy", "Ints", "3", on=1),
    ]
    table = upserts.current_lines_table(spark, str(tmp_path))
    for batch in (prop_lines[:1], prop_lines[1:2], prop_lines[2:], prop_lines):
        upserts.merge_lines_by_week(b.make_df(spark, batch, schemas.PROP_LINES), table)
    assert_rows_equal(
        table.read().select("player", "line"), [("Ann", 1.0), ("Bo", 2.0), ("Cy", 3.0)]
    )
    assert table.version() == 2


def test_roster_upsert_replaces_entire_rows(spark, warehouse):
    july = dt.datetime(2025, 7, 1)
    august = dt.datetime(2025, 8, 1)
    older_batch = [
        b.make_roster_entry("Ann", "1", updated_at=july),
        b.make_roster_entry("Bo", "2"),
        b.make_roster_entry("Nobody", None),
    ]
    newer_batch = [
        b.make_roster_entry(name, "1", team, updated_at=august)
        for name, team in (("Anne", None), ("Ann", "SF"))
    ]
    table = upserts.current_roster_table(spark, warehouse.root)
    for name, batch in (
        ("older", older_batch),
        ("newer", newer_batch),
        ("older", older_batch),
    ):
        with warehouse.quarantine(name) as quarantine:
            upserts.merge_roster(
                b.make_df(spark, batch, schemas.PLAYERS), table, quarantine
            )
    assert_rows_equal(
        table.read().select("gsis_id", "display_name", "team_abbr"),
        [("1", "Anne", None), ("2", "Bo", "BUF")],
    )
    assert_rows_equal(warehouse.refused().select("reason"), [("no gsis_id",)])
