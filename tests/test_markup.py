"""Unit tests for the HTML page parser. All markup is synthetic, and much of it is intentionally malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blendrank.functions.markup import Layout, PageParser, Selector
from tests import brute_force

FRAGMENTS = [
    *(
        "<div>",
        "</div>",
        "<DIV CLASS='x y'>",
        '<div class=" x  y " title="a>b">',
        "<div class=y title=T>",
        "<div/>",
    ),
    *("<li>", "</li>", "<a>", "</a>", "</A >", "<a href=/x/>", "<b>", "</b>", "</p>"),
    *("<br>", "</br>", "<img src='>'/>", "<b title='<a>'>", '<b title="<!--">'),
    *(
        "<!-- <a>no</a> -->",
        "<script>s='<a>'</script>",
        "<STYLE>a>b{}</STYLE>",
        "<!DOCTYPE html>",
    ),
    *("word", " ", "\n", "&amp;", "&nbsp;", "&#233;", "1 < 2", "é🔥"),
]
FIELDS = {
    "link": Selector("a"),
    "any_y": Selector("div", "y"),
    "titled": Selector("div", "x y", "a>b"),
}


def extract_matches(html: str, selector: Selector) -> list[str]:
    return PageParser(Layout({"field": selector})).read(html)["field"]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30),
    st.sampled_from([None, Selector("li"), Selector("div", "x")]),
)
def test_parser_matches_dom_reference_implementation(fragments, card_selector):
    html = "".join(fragments)
    layout = Layout(FIELDS, card_selector)
    assert PageParser(layout).read(html) == brute_force.parse_page(html, layout)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12))
def test_parser_state_does_not_leak_between_pages(fragments):
    html, layout = "".join(fragments), Layout(FIELDS)
    parser = PageParser(layout)
    for prefix_length in range(len(html) + 1):
        assert parser.read(html[:prefix_length]) == PageParser(layout).read(
            html[:prefix_length]
        )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<a> A<b>l</b>&amp;\n</a>", [" Al&\n"]),
        ("<p><a>open</p>after", ["open"]),
        ("<a>to the end<p>of the page", ["to the endof the page"]),
        ('<li><a href="x"/>Name</li>after', ["Name"]),
        ("<a>stray</b> end tag</a>", ["stray end tag"]),
        ("<a>&am<!-- -->p;</a>", ["&amp;"]),
        ("<a>cut<b class='of", ["cut"]),
        ("<a>x<script>never closed <a>y", ["x"]),
        ("<a>x<!-- never closed <a>y", ["x"]),
    ],
)
def test_extracts_element_text(html, expected):
    assert extract_matches(html, Selector("a")) == expected


def test_selector_matches_single_class_by_membership_and_multiple_classes_exactly():
    html = '<i class="x y">1</i><i class="y x">2</i><i class="x y z">3</i><i class="xy">4</i>'
    assert extract_matches(html, Selector("i", "x")) == ["1", "2", "3"]
    assert extract_matches(html, Selector("i", "x y")) == ["1"]


@pytest.mark.parametrize(
    "piece", ["<p>", "<p></b>", "<a ", "<a x='", "<!--", "<script ", "<"]
)
def test_malformed_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    extract_matches(piece * 100_000, Selector("div"))
    assert time.process_time() - start_time < 5
