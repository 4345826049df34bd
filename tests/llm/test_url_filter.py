import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blendrank.llm.queries import SITE_RULES
from blendrank.llm.url_filter import SiteRule, canonical_url, classify_urls, read_rules
from blendrank.llm.wildcards import Automaton, Glob
from tests.compare import assert_rows_equal
from tests.llm.corpus import pages

GLOB_TO_REGEX = {
    "a": "a",
    "B": "B",
    "/": "/",
    "é": "é",
    "?": ".",
    r"\?": r"\?",
    "[a-b]": "[a-b]",
    "[!a]": "[^a]",
}
WILDCARD_TO_REGEX = {"": "", "*": "[^/?]*", "**": ".*"}
PATTERNS = st.lists(
    st.tuples(
        st.sampled_from(list(WILDCARD_TO_REGEX)), st.sampled_from(list(GLOB_TO_REGEX))
    ),
    max_size=4,
)


@settings(deadline=None)
@given(
    st.lists(PATTERNS, max_size=60),
    st.lists(st.text("aAbB/?é", max_size=6), max_size=20),
    st.booleans(),
)
def test_automaton_matches_regex_reference(patterns, texts, ignore_case):
    automaton = Automaton(
        [Glob("".join(map("".join, pattern)), ignore_case) for pattern in patterns]
    )
    regexes = [
        "".join(
            WILDCARD_TO_REGEX[wildcard] + GLOB_TO_REGEX[token]
            for wildcard, token in pattern
        ).encode()
        for pattern in patterns
    ]

    def find_first_match(text: str) -> int:
        matches = (
            re.fullmatch(regex, text.encode(), re.I * ignore_case) for regex in regexes
        )
        return next((i for i, match in enumerate(matches) if match), -1)

    assert automaton.first_match(pa.array(texts, pa.string())).tolist() == list(
        map(find_first_match, texts)
    )


def test_pattern_can_span_multiple_bitset_words():
    automaton = Automaton([Glob("x" * 62), Glob("ab" * 150 + "*c**")])
    texts = [
        "x" * 62,
        "x" * 63,
        "ab" * 150 + "--c/d",
        "ab" * 150 + "/c",
        "ab" * 149 + "c",
    ]
    assert automaton.n_words == 6 and automaton.first_match(
        pa.array(texts)
    ).tolist() == [0, -1, 1, -1, -1]


def test_malformed_rules_are_rejected():
    with pytest.raises(ValueError, match="class"):
        Automaton([Glob("a[bc")])
    with pytest.raises(ValueError, match="slash"):
        SiteRule("block", "org", "es")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/es/" + "x" * 50_000
    # All of these URLs are fictitious.
    cases = {
        "https://WWW.Example.ORG/es/1?x=/en/1#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://casino.example.com/fr/": (
            "casino.example.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        "http://casino.example.com/en/": ("casino.example.com", "/en/", None, "block"),
        "http://example.net/a/Login?next=/": ("example.net", "/a/Login", None, "block"),
        "http://roads.example.net/x.com/de/": (
            "roads.example.net",
            "/x.com/de/",
            None,
            "allow",
        ),
        "http://Éxample.org?to=http://a.com/de/": ("Éxample.org", "", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
        f"http://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for url in cases for page_id in (1, 1, None)]
    classified_df = classify_urls(pages(spark, rows), SITE_RULES).drop("pattern")
    assert_rows_equal(
        classified_df, [(page_id, *cases[url]) for page_id, url, _ in rows]
    )


def test_first_rule_takes_precedence_on_equal_length(spark):
    rules = [SiteRule("block", "b.org", "/"), SiteRule("allow", "org", "/xy")]
    pages_df = pages(spark, [(1, "http://b.org/xyz", None)])
    assert [
        classify_urls(pages_df, ordered_rules).first().rule
        for ordered_rules in (rules, rules[::-1])
    ] == ["b.org/", "org/xy"]


def test_wildcard_rules_match_canonical_urls(spark, tmp_path):
    assert (
        canonical_url(b"me:pw@Ex%41mple.org.:80", b"//a/./b/../%63%3f/", b"?x=/%79")
        == b".example.org/a/c%3F?x=%2Fy"
    )
    # All of these URLs are fictitious.
    blocked = [
        "site.xxx/a",
        "best.casino/",
        "a.net/%6Cogin",
        "a.net/login/",
        "a.xxx.:8080",
        "a.net/cart/x/..#top",
    ]
    allowed = [
        "a.net/story?next=/login",
        "ads.x@a.net/",
        "a.net/login/../story",
        "a.net/x?y.zip",
        "a.net/the.casino/",
    ]
    rows = [
        (page_id, f"https://{url}", None)
        for page_id, url in enumerate(blocked + allowed)
    ]
    expected = enumerate(["block"] * len(blocked) + ["allow"] * len(allowed))
    assert_rows_equal(
        classify_urls(pages(spark, rows)).select("page_id", "verdict"), expected
    )
    (tmp_path / "rules.txt").write_text("deny **")
    with pytest.raises(ValueError, match="'deny"):
        read_rules(str(tmp_path / "rules.txt"))


def test_empty_input_and_empty_rules(spark):
    assert classify_urls(pages(spark, [])).collect() == []
    assert (
        classify_urls(
            pages(spark, [(1, "a://b/c", None)]), wildcards=(), default="block"
        )
        .first()
        .verdict
        == "block"
    )
