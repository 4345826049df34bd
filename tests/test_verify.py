"""Finding what a warehouse has lost or doubled, and finishing loads whose pages are no longer at hand."""

import pytest

from blendrank import schemas
from blendrank.cli import main
from blendrank.jobs.backfill import backfill_adp
from blendrank.jobs.dashboard_tables import DashboardTables
from blendrank.jobs.ingest import ingest, resume
from blendrank.jobs.runs import RunLedger, ingest_runs, reconcile, with_run_ids
from blendrank.jobs.verify import MISMATCH_CONDITION, compare_tables, verify
from blendrank.sources.history import History
from blendrank.sources.warehouse import Warehouse
from tests import builders as b
from tests.compare import assert_rows_equal
from tests.side_by_side import run_checks_concurrently


def make_list_captures_df(spark, *minutes: float, on: int = 1, first_page: int = 1):
    numbered = enumerate(minutes, first_page)
    pages = [
        b.make_capture("adp", b.render_adp_page(), on, page_no=page_no, minute=minute)
        for page_no, minute in numbered
    ]
    return b.make_df(spark, [*pages, pages[0]], schemas.PAGE_CAPTURES)


def test_a_balance_counts_repeats_and_sees_where_a_null_is(spark):
    columns = "date DATE, player STRING, team STRING"
    one = b.day(1)
    two = b.day(2)
    expected = b.make_df(
        spark, [(one, "Ann", "Buf")] * 3 + [(one, "Bo", None)], columns
    )
    found = b.make_df(
        spark, [(one, "Ann", "Buf"), (one, None, "Bo"), (two, None, None)], columns
    )
    assert_rows_equal(
        compare_tables("adp", expected, found),
        [("adp", one, 4, 3, 1), ("adp", two, 0, 0, 1)],
    )


def test_an_empty_warehouse_has_nothing_to_verify_or_resume(spark, tmp_path):
    resume(Warehouse(spark, str(tmp_path)))
    assert verify(Warehouse(spark, str(tmp_path))).isEmpty() and not list(
        tmp_path.iterdir()
    )


def test_a_warehouse_of_runs_whole_days_and_foreign_rows_agrees_until_it_is_damaged(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    baseline = b.make_df(
        spark,
        [b.make_capture("baseline", b.render_baseline_page())],
        schemas.PAGE_CAPTURES,
    )
    reconcile(make_list_captures_df(spark, 0, 300).union(baseline), warehouse)
    backfill_adp(
        b.make_df(spark, [b.adp_row("Ann", "1", on=3)], schemas.ADP_RAW), warehouse
    )
    ingest(
        make_list_captures_df(spark, 0, on=2).union(
            make_list_captures_df(spark, 0, on=3)
        ),
        warehouse,
    )
    DashboardTables(warehouse).update(
        b.make_df(spark, [b.make_roster_entry("Ann", "1")] * 2, schemas.PLAYERS)
    )
    sizes = {
        "run_ledger": {1: 3},
        "adp": {1: 100, 2: 50},
        "projections": {1: 50},
        "summary": {1: 100, 2: 50, 3: 2},
        "directory": {1: 1, 3: 1},
    }
    assert_rows_equal(
        verify(warehouse),
        [
            (table, b.day(on), n, 0, 0)
            for table in sizes
            for on, n in sizes[table].items()
        ],
    )

    # Made-up damage: one date loses a player, and the other gets three rows twice.
    history = with_run_ids(warehouse.adp)
    history.replace(history.read([b.day(1)]).filter("player != 'Player 3'"))
    history.append(history.read([b.day(2)]).filter("`index` < 3"))
    faults = verify(warehouse, [b.day(1), b.day(2)]).filter(MISMATCH_CONDITION)
    assert_rows_equal(
        faults, [("adp", b.day(1), 100, 2, 0), ("adp", b.day(2), 50, 0, 3)]
    )


def test_loads_that_were_cut_off_or_held_back_are_finished_from_the_stored_pages(
    spark, tmp_path, monkeypatch
):
    mark_complete = History._mark_complete
    doomed = set()

    def die_once(history, write):
        if history.path in doomed:
            doomed.remove(history.path)
            raise ConnectionError("cluster lost")
        mark_complete(history, write)

    def check(load, table: str | None, rows_per_run: list[tuple]) -> None:
        warehouse = Warehouse(spark, str(tmp_path / f"{load.__name__}_{table}"))
        load(make_list_captures_df(spark, 0), warehouse)
        late = make_list_captures_df(spark, 1, 300, first_page=2)
        if table:
            doomed.add(f"{warehouse.root}/{table}")
            with pytest.raises(ConnectionError):
                load(late, warehouse)
            with pytest.raises(SystemExit, match="snapshots differ"):
                main(["verify", "--warehouse", warehouse.root])
        else:
            load(late, warehouse)
        main(["resume", "--warehouse", warehouse.root])
        assert_rows_equal(
            RunLedger(warehouse).rows("adp").groupBy("run_no").count(), rows_per_run
        )
        main(["verify", "--warehouse", warehouse.root])
        stored = warehouse.adp.pieces()
        resume(warehouse)
        assert warehouse.adp.pieces() == stored and warehouse.refused().isEmpty()

    monkeypatch.setattr(History, "_mark_complete", die_once)
    by_runs = (reconcile, "nfl_adp"), (reconcile, "run_ledger"), (ingest_runs, None)
    run_checks_concurrently(
        check,
        [
            (ingest, "nfl_adp", [(None, 150)]),
            *((*case, [(1, 100), (2, 50)]) for case in by_runs),
        ],
    )
