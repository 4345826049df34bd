"""Test extraction and ingestion against a reference that parses each page with the standard library's parser."""

import json
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from blendrank.football import PLAYER_KEY, STATS
from blendrank.functions.markup import Layout, Selector
from blendrank.layouts import LAYOUTS
from blendrank.queries import audits, ingest, sql, steps
from blendrank.sources.warehouse import Warehouse
from tests import brute_force
from tests.builders import (
    CARD_CLASS,
    render_adp_page,
    make_capture,
    card,
    day,
    read_rows,
    write_tables,
)
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module", params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def captures(data_dir):
    return list(
        {
            page["capture_id"]: page for page in read_rows(data_dir, "page_captures")
        }.values()
    )


@pytest.fixture(scope="module")
def extracted(captures):
    return brute_force.extract_tables(captures)


@pytest.fixture(scope="module")
def extracted_dir(extracted, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("extracted"), **extracted)


@pytest.fixture(scope="module")
def found(captures):
    """Each parseable capture paired with its extracted field values."""
    parseable_pages = [
        page
        for page in captures
        if page["html"] is not None and page["source"] in LAYOUTS
    ]
    return [
        (page, brute_force.parse_page(page["html"], LAYOUTS[page["source"]]))
        for page in parseable_pages
    ]


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (ingest.extract_line_cards, "prop_lines"),
        (ingest.extract_adp_rows, "adp_raw"),
        (ingest.extract_baseline_rows, "baseline_raw"),
    ],
)
def test_extracted_rows_match_reference(spark, data_dir, extracted, query, table):
    result_df = query(spark, data_dir)
    assert extracted[table]
    assert_rows_equal(
        result_df,
        ([row[name] for name in result_df.columns] for row in extracted[table]),
    )


def test_page_validation_report(spark, data_dir, captures, found):
    validation_results = {
        page["capture_id"]: (
            "no_html" if page["html"] is None else "unknown_source",
            None,
            None,
        )
        for page in captures
    }
    for page, field_values in found:
        max_count = max(map(len, field_values.values()))
        min_count = min(map(len, field_values.values()))
        if page["source"] == "lines":
            min_count = len(brute_force.extract_line_cards([page]))
            status = (
                "empty"
                if max_count == 0
                else "broken_cards" if min_count < max_count else "ok"
            )
        else:
            status = (
                "short"
                if min_count < 50
                else (
                    "uneven"
                    if min_count < max_count
                    else "long" if max_count > 50 else "ok"
                )
            )
        validation_results[page["capture_id"]] = status, max_count, min_count
    expected = [
        (
            page["capture_id"],
            page["source"],
            page["date"],
            *validation_results[page["capture_id"]],
        )
        for page in captures
    ]
    assert_rows_equal(audits.page_validation_report(spark, data_dir), expected)


def test_extracts_cards_with_full_labels_and_label_tokens(spark, data_dir, found):
    cards = [
        (page["capture_id"], card_no, *fields)
        for page, field_values in found
        if page["source"] == "lines"
        for card_no, fields in enumerate(zip(*field_values.values()))
    ]
    assert_rows_equal(steps.extract_cards(spark, data_dir), cards)
    label_counts = Counter(label for *_, label in cards)
    expected = [
        (label, n, [*(label or "").split(), None, None][1])
        for label, n in label_counts.items()
    ]
    assert_rows_equal(steps.label_token(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "fields"),
    [(steps.extract_rows, PLAYER_KEY), (steps.extract_titled_cells, STATS)],
)
def test_extracts_selected_fields_from_list_pages(
    spark, data_dir, captures, found, query, fields, tmp_path
):
    expected = [
        (page["capture_id"], row_no, *(field_values[field][row_no] for field in fields))
        for page, field_values in found
        if all(len(field_values.get(field, [])) >= 50 for field in fields)
        for row_no in range(50)
    ]
    assert_rows_equal(query(spark, data_dir, str(tmp_path)), expected)
    sources = ("adp", "baseline") if query is steps.extract_rows else ("baseline",)
    valid_ids = {row[:1] for row in expected}
    quarantined_df = Warehouse(spark, str(tmp_path)).refused().select("capture_id")
    input_ids = [
        (page["capture_id"],) for page in captures if page["source"] in sources
    ]
    assert_rows_equal([*valid_ids, *quarantined_df.collect()], input_ids)


def test_every_baseline_row_is_cast_or_quarantined(spark, data_dir, tmp_path):
    valid_ids = (
        steps.cast_strict(spark, data_dir, str(tmp_path)).select("row_id").collect()
    )
    quarantined_ids = [
        (json.loads(row.record)["row_id"],)
        for row in Warehouse(spark, str(tmp_path)).refused().collect()
    ]
    assert quarantined_ids
    assert_rows_equal(
        valid_ids + quarantined_ids,
        [(row["row_id"],) for row in read_rows(data_dir, "baseline_raw")],
    )


@pytest.mark.parametrize(
    ("query", "complaint"),
    [
        (steps.extract_cards, "a card is refused"),
        (steps.label_token, "fewer than two words"),
        (steps.extract_rows, "a page is refused"),
        (steps.extract_titled_cells, "a page is refused"),
        (steps.cast_strict, "is no double"),
    ],
)
def test_strict_mode_raises_on_invalid_input(spark, medium_dir, query, complaint):
    with pytest.raises((ValueError, PySparkException), match=complaint):
        query(spark, medium_dir, strict=True).collect()


@pytest.mark.parametrize(
    "layout",
    [
        ingest.LINK_LIST,
        Layout({"item": Selector("li"), "link": Selector("a")}, card=Selector("ul")),
    ],
)
def test_extracts_cards_with_custom_selectors(spark, data_dir, layout):
    expected = [
        (page["page_id"], card_no, *fields)
        for page in read_rows(data_dir, "pages")
        for card_no, fields in enumerate(
            zip(*brute_force.parse_page(page["html"] or "", layout).values())
        )
        if None not in fields
    ]
    assert_rows_equal(
        ingest.extract_cards_by_selector(spark, data_dir, layout), expected
    )


def test_malformed_cards_are_quarantined_without_renumbering(spark, tmp_path):
    ignored_html = card("Collapsed", "Over 1", css_class=CARD_CLASS.split()[0])
    malformed_html = card(None, "Over 1") + card("Ann") + card("Ann", "Over")
    page = make_capture(
        "lines",
        ignored_html + malformed_html + card(" Bo ", "Over 2.5", "Under 9"),
        page_key="Ints",
    )
    no_html_page = make_capture("lines", None, page_key="Ints")
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    cards_df = ingest.extract_line_cards(
        spark,
        write_tables(tmp_path, page_captures=[page, page, no_html_page]),
        warehouse.root,
    )
    assert_rows_equal(
        cards_df.select("card_no", "player", "stat", "value"),
        [(3, " Bo ", "Ints", "2.5")],
    )

    quarantined = [
        (r.capture_id, r.reason, json.loads(r.record).get("card_no"))
        for r in warehouse.refused().collect()
    ]
    reasons = ["no player", "no label", "label has fewer than two words"]
    expected = [
        (page["capture_id"], reason, card_no) for card_no, reason in enumerate(reasons)
    ]
    assert_rows_equal(
        quarantined, [*expected, (no_html_page["capture_id"], "no html", None)]
    )


def test_short_pages_are_quarantined_and_long_pages_truncated(spark, tmp_path):
    short_page = make_capture("adp", render_adp_page(49))
    long_page = make_capture("adp", render_adp_page(51))
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    adp_df = ingest.extract_adp_rows(
        spark,
        write_tables(tmp_path, page_captures=[short_page, long_page]),
        warehouse.root,
    )
    assert_rows_equal(
        adp_df.select("capture_id", "row_no"),
        [(long_page["capture_id"], row_no) for row_no in range(50)],
    )
    expected = [("page", short_page["capture_id"], "short page: 49 matches of player")]
    assert_rows_equal(
        warehouse.refused().select("kind", "capture_id", "reason"), expected
    )


def test_quarantine_report_counts_every_rejection_kind(spark, tmp_path):
    lines_page = make_capture(
        "lines",
        card("Ann", "Over 1") + card("Ann", "Over 2") + card(None) * 2,
        page_key="Ints",
    )
    adp_page = make_capture("adp", render_adp_page().replace(">3.5<", ">--<"))
    no_html_page = make_capture("baseline", None, on=2)
    report_df = ingest.quarantine_report(
        spark,
        write_tables(
            tmp_path, page_captures=[lines_page, lines_page, adp_page, no_html_page]
        ),
    )
    expected = [
        (day(1), "card", "no player", 2, lines_page["capture_id"]),
        (day(1), "cell", "conflicting values", 1, None),
        (day(1), "row", "adp is not a number", 2, adp_page["capture_id"]),
        (day(2), "page", "no html", 1, no_html_page["capture_id"]),
    ]
    assert_rows_equal(report_df, expected)
