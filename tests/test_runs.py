"""Test the run ledger with standalone, late, duplicate and out-of-order pages, and with interrupted loads."""

import pytest

from blendrank import schemas
from blendrank.jobs import page_store, status
from blendrank.jobs.backfill import backfill_adp
from blendrank.jobs.compaction import compact
from blendrank.jobs.ingest import ingest
from blendrank.jobs.runs import RunLedger, add_run, ingest_runs, reconcile
from blendrank.sources.warehouse import Warehouse
from tests import builders as b
from tests import plain_runs
from tests.compare import assert_rows_equal


def make_list_capture(minute: float, on: int = 1, page_no: int = 1) -> dict:
    """Build an ADP list page capture with one invalid row."""
    return b.make_capture(
        "adp",
        b.render_adp_page().replace(">25.5<", ">--<", 1),
        on,
        page_no=page_no,
        minute=minute,
    )


def make_lines_capture(minute: float, line_value: str) -> dict:
    return b.make_capture(
        "lines",
        b.card("Player 1", f"Over {line_value}") + b.card(None),
        1,
        "Ints",
        minute=minute,
    )


def baseline(minute: float) -> dict:
    return b.make_capture("baseline", b.render_baseline_page(), minute=minute)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def given(spark):
    return lambda *pages: b.make_df(spark, pages, schemas.PAGE_CAPTURES)


def count_rows_per_run(warehouse: Warehouse, table_name: str = "adp") -> dict:
    return dict(
        RunLedger(warehouse).rows(table_name).groupBy("run_no").count().collect()
    )


def count_quarantine_reasons(warehouse: Warehouse) -> dict:
    return dict(warehouse.refused().groupBy("reason").count().collect())


def assert_warehouse_contents(
    warehouse: Warehouse, captures: list[dict], histories: dict[str, list[dict]]
) -> None:
    assert_rows_equal(
        status.run_totals(warehouse), plain_runs.compute_run_totals(captures, histories)
    )
    for table_name, rows in histories.items():
        stored_df = RunLedger(warehouse).rows(table_name)
        assert_rows_equal(
            stored_df, [[row[column] for column in stored_df.columns] for row in rows]
        )


def test_reconcile_rebuilds_only_runs_with_new_pages(warehouse, given, monkeypatch):
    first_page = make_list_capture(0)
    second_page = make_list_capture(300)
    late_page = make_list_capture(301, page_no=2)
    reconcile(given(first_page, second_page, make_list_capture(0, on=2)), warehouse)
    unaffected_partition = warehouse.adp.pieces()[b.day(2)]
    rebuilt_ids = []
    original_builder = page_store.BUILDERS["adp"]

    def spy_builder(pages_df, *args, **kwargs):
        rebuilt_ids.extend(page.capture_id for page in pages_df.collect())
        return original_builder(pages_df, *args, **kwargs)

    monkeypatch.setitem(page_store.BUILDERS, "adp", spy_builder)
    reconcile(given(late_page, first_page), warehouse)
    assert sorted(rebuilt_ids) == [second_page["capture_id"], late_page["capture_id"]]
    assert warehouse.adp.pieces()[
        b.day(2)
    ] == unaffected_partition and count_rows_per_run(warehouse) == {1: 98, 2: 98}

    partitions_before = warehouse.adp.pieces()
    reconcile(given(late_page, second_page), warehouse)
    assert warehouse.adp.pieces() == partitions_before and len(rebuilt_ids) == 2


def test_ingest_runs_appends_new_run_and_quarantines_late_page(warehouse, given):
    ingest_runs(given(make_list_capture(300)), warehouse)
    initial_files = set(warehouse.adp.read().inputFiles())
    late_page = make_list_capture(301, page_no=2)
    ingest_runs(
        given(
            make_list_capture(0),
            make_list_capture(1, page_no=2),
            make_list_capture(2, page_no=3),
            late_page,
        ),
        warehouse,
    )
    assert initial_files < set(
        warehouse.adp.read().inputFiles()
    ) and count_rows_per_run(warehouse) == {1: 147, 2: 49}
    quarantined_df = (
        warehouse.refused().filter("kind = 'page'").select("capture_id", "reason")
    )
    assert_rows_equal(
        quarantined_df, [(late_page["capture_id"], "late page of a stored run")]
    )

    reconcile(given(late_page), warehouse)
    assert count_rows_per_run(warehouse) == {
        1: 147,
        2: 98,
    } and count_quarantine_reasons(warehouse) == {"adp is not a number": 5}


def test_daily_ingest_of_late_page_preserves_added_run(warehouse, given):
    initial_pages = [make_list_capture(0), baseline(1)]
    ingest(given(*initial_pages), warehouse)
    initial_files = set(warehouse.adp.read().inputFiles())
    add_run(given(make_list_capture(300)), warehouse, run_no=2)
    assert initial_files < set(warehouse.adp.read().inputFiles())
    compact(warehouse.adp)
    ingest(given(make_list_capture(2, page_no=2)), warehouse)
    assert count_rows_per_run(warehouse) == {1: 98, 2: 49}

    ingest(
        given(initial_pages[0] | {"html": b.render_adp_page()}), warehouse, replace=True
    )
    assert count_rows_per_run(warehouse) == {1: 99, 2: 49} and count_rows_per_run(
        warehouse, "projections"
    ) == {1: 50}
    assert count_quarantine_reasons(warehouse) == {"adp is not a number": 2}


def test_interrupted_daily_ingest_completes_when_registered_in_ledger(
    warehouse, given, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setitem(page_store.BUILDERS, "adp", lambda *_: 1 / 0)
        ingest(given(make_list_capture(0)), warehouse)
    ingest_runs(given(make_list_capture(300)), warehouse)
    assert count_rows_per_run(warehouse) == {1: 49, 2: 49}


def test_explicit_run_numbers_take_precedence_over_capture_times(warehouse, given):
    no_timestamp_df = given(make_list_capture(0), make_list_capture(0, page_no=2)).drop(
        "captured_at"
    )
    reconcile(no_timestamp_df, warehouse)
    assert count_quarantine_reasons(warehouse) == {
        "no capture time and no run number": 2
    }
    add_run(no_timestamp_df, warehouse, run_no=3)
    ingest_runs(given(make_list_capture(0)), warehouse)
    add_run(
        given(
            make_list_capture(30),
            make_list_capture(31, page_no=2),
            make_list_capture(32, page_no=3),
        ),
        warehouse,
        run_no=2,
    )
    reconcile(given(make_list_capture(15), make_list_capture(900)), warehouse)
    assert count_rows_per_run(warehouse) == {1: 49, 2: 147, 3: 98, 4: 49}
    assert count_quarantine_reasons(warehouse) == {
        "adp is not a number": 7,
        "fits several runs that were numbered apart": 1,
    }


def test_external_rows_are_preserved_until_explicitly_replaced(spark, warehouse, given):
    backfill_adp(b.make_df(spark, [b.adp_row("Ann", "1")], schemas.ADP_RAW), warehouse)
    add_run(given(make_list_capture(300)), warehouse, run_no=2)
    compact(warehouse.adp)
    first_run_df = given(make_list_capture(0))
    reconcile(first_run_df, warehouse)
    assert (
        count_rows_per_run(warehouse) == {None: 1, 2: 49}
        and count_quarantine_reasons(warehouse)[page_store.EXTERNAL_ROWS_REASON] == 1
    )
    reconcile(first_run_df, warehouse, replace=True)
    assert count_rows_per_run(warehouse) == {1: 49, 2: 49} and count_quarantine_reasons(
        warehouse
    ) == {"adp is not a number": 2}
