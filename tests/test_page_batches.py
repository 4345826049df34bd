"""Tests that Arrow batches sent to Python stay bounded in size regardless of page length. All pages are synthetic."""

import pytest

from blendrank import schemas
from blendrank.functions.markup import Layout, Selector
from blendrank.jobs import runs, status
from blendrank.operators.extract import find_fields
from blendrank.queries.catalog import QUERIES
from blendrank.sources.warehouse import Warehouse
from tests import builders as b
from tests.compare import assert_rows_equal

PADDING = f"<!--{'é🔥' * 3_000}-->"


@pytest.fixture
def session(spark, monkeypatch):
    """Return a Spark session with three-row Arrow batches, where any input batch over 4 KB fails its task."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def enforce_size_limit(batches):
        for batch in batches:
            if batch.nbytes > 4_096:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    def map_in_arrow_with_size_limit(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(enforce_size_limit(batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_with_size_limit)
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    return small_batch_session


def test_pages_are_reassembled_across_batch_boundaries(session):
    texts = ["x" * (length - 7) for length in (511, 512, 513, 1_024, 1_536)] + [
        "é🔥" * 3_000,
        "",
    ] * 9
    cases = [(None, None), ("", []), *((f"<a>{text}</a>", [text]) for text in texts)]
    pages_df = b.make_df(
        session,
        [(index, None, html) for index, (html, _) in enumerate(cases)],
        "n INT, page INT, html STRING",
    )
    extracted_df = find_fields(pages_df, Layout({"link": Selector("a")}))
    assert_rows_equal(
        extracted_df, [(index, None, links) for index, (_, links) in enumerate(cases)]
    )


def test_reconcile_handles_long_pages(session, tmp_path):
    warehouse = Warehouse(session, str(tmp_path))
    runs.reconcile(
        b.make_df(
            session,
            [b.make_capture("adp", PADDING + b.render_adp_page())],
            schemas.PAGE_CAPTURES,
        ),
        warehouse,
    )
    assert_rows_equal(
        status.run_totals(warehouse).select("run_no", "n_captures", "n_adp"),
        [(1, 1, 50)],
    )


def test_long_incomplete_pages_and_null_html_are_quarantined_with_reasons(
    session, tmp_path
):
    pages = [
        b.make_capture("adp", PADDING + b.render_adp_page(49)),
        b.make_capture("adp", None, page_no=2),
    ]
    report_df = QUERIES["quarantine_report"](
        session, b.write_tables(tmp_path, page_captures=pages)
    )
    assert sorted(row.reason.split(":")[0] for row in report_df.collect()) == [
        "no html",
        "short page",
    ]


def test_second_run_of_long_pages_is_appended(session, tmp_path):
    pages = [
        b.make_capture("adp", PADDING + b.render_adp_page(), minute=minute)
        for minute in (0, 200)
    ]
    warehouse = Warehouse(session, str(tmp_path))
    for run_no in (1, 2):
        runs.ingest_runs(
            b.make_df(session, pages, schemas.PAGE_CAPTURES), warehouse, [run_no]
        )
    assert_rows_equal(
        runs.RunLedger(warehouse).rows("adp").groupBy("run_no").count(),
        [(1, 50), (2, 50)],
    )


def test_card_numbering_is_preserved_across_batches(session, tmp_path):
    html = "".join(
        b.card(f"Zoë {card_no}", f"Over {card_no}.5") for card_no in range(200)
    )
    data_dir = b.write_tables(
        tmp_path, page_captures=[b.make_capture("lines", html, page_key="Ints")]
    )
    cards_df = QUERIES["extract_line_cards"](session, data_dir).select(
        "card_no", "player", "value"
    )
    assert_rows_equal(
        cards_df,
        [(card_no, f"Zoë {card_no}", f"{card_no}.5") for card_no in range(200)],
    )
