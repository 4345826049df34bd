"""Tests for name matching across sources. All names and misspellings are synthetic."""

import random
from itertools import pairwise, product

import pytest

from blendrank import schemas
from blendrank.operators.components import connected_components
from blendrank.operators.edit_distance import edit_distance_join
from blendrank.plans.linking import link_players
from blendrank.queries import names
from tests import builders as b
from tests.brute_force import levenshtein
from tests.compare import assert_rows_equal


def misspell(text: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", "a", "🔥"])
            + text[index + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize(("max_distance", "segments"), [(2, 8), (1, 2), (3, 5)])
def test_edit_distance_join_finds_all_matching_pairs(spark, max_distance, segments):
    rng = random.Random(3)
    short_strings = {
        "".join(letters) for n in range(5) for letters in product("aé", repeat=n)
    }
    long_strings = [
        "".join(rng.choices("abé🔥 ", k=length))
        for length in [*range(5, 26), 70]
        for _ in range(2)
    ]
    candidates = short_strings | set(long_strings)
    probes = short_strings | {misspell(text, rng) for text in long_strings * 8}
    expected = [
        (probe, candidate, distance)
        for probe, candidate in product(probes, candidates)
        if abs(len(probe) - len(candidate)) <= max_distance
        and (distance := levenshtein(probe, candidate)) <= max_distance
    ]
    input_dfs = b.make_df(spark, list(zip(probes)), "probe STRING"), b.make_df(
        spark, list(zip(candidates)), "candidate STRING"
    )
    assert_rows_equal(edit_distance_join(*input_dfs, max_distance, segments), expected)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_name_suggestions_match_brute_force_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    prop_line_names = {row["player"] for row in b.read_rows(data_dir, "prop_lines")} - {
        None
    }
    baseline_names = {
        row["player"] for row in b.read_rows(data_dir, "baseline_raw")
    } - {None}
    normalized = {
        name: name.replace(".", "").lower() for name in prop_line_names | baseline_names
    }
    expected = []
    for name in prop_line_names - baseline_names:
        candidates = [
            candidate
            for candidate in baseline_names
            if abs(len(normalized[name]) - len(normalized[candidate])) <= 2
        ]
        ranked = sorted(
            (levenshtein(normalized[name], normalized[candidate]), candidate)
            for candidate in candidates
        )
        if ranked and (min_distance := ranked[0][0]) <= 2:
            expected.append(
                (
                    name,
                    ranked[0][1],
                    min_distance,
                    sum(distance == min_distance for distance, _ in ranked),
                )
            )
    assert expected
    assert_rows_equal(names.suggest_name_matches(spark, data_dir), expected)


def test_blends_are_recovered_only_for_unique_matches_without_existing_lines(
    spark, tmp_path
):
    baseline_names = ["T.E. Dogwood", "Rae Birch", "Jon Alder", "Jan Alder"]
    baseline_rows = [
        b.make_baseline_row(name, {"rec_tds": "1"}, day)
        for name in baseline_names
        for day in (1, 2)
    ]
    prop_lines = [
        b.line(name, "Rec_TDs", "2")
        for name in ("TE Dogwood", "Ray Birch", "Rae Birch", "Jen Alder", None)
    ]
    prop_lines += [b.line("Ray Birch", "Rec_TDs", "3", on=2)] * 2
    recovered_df = names.recovered_blends(
        spark,
        b.write_tables(tmp_path, baseline_raw=baseline_rows * 2, prop_lines=prop_lines),
    )
    expected = [
        ("T.E. Dogwood", b.day(1), 6.0, 12.0),
        ("Rae Birch", b.day(2), 6.0, 18.0),
    ]
    assert_rows_equal(recovered_df.drop("team", "position"), expected)


@pytest.fixture
def tiny_arrow_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.usefixtures("tiny_arrow_batches")
def test_connected_components_span_arrow_batches(spark):
    path_nodes = random.Random(4).sample(range(300), 300)
    star_edges = [(leaf, 999) for leaf in range(500, 600)]
    edges = sorted([*pairwise(path_nodes), *star_edges, *star_edges, (700, 700)])
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 500) for node in (*range(501, 600), 999)
    ]
    assert_rows_equal(
        connected_components(b.make_df(spark, edges, "a INT, b INT")), expected
    )


def test_linking_disambiguates_shared_names_and_leaves_uncertain_rows_unlinked(spark):
    roster = [
        b.make_roster_entry("Alex Marlow", "passer", "BUF", "QB"),
        b.make_roster_entry("Alex Marlow", "runner", "SF", "RB"),
        b.make_roster_entry("Alex Marlow", "father", "SF", "RB", "RET"),
        b.make_roster_entry("Zoë Quintero Jr.", "zoe", "KC", "TE"),
        b.make_roster_entry("Sam Twinning", "twin-1"),
        b.make_roster_entry("Sam Twinning", "twin-2"),
        b.make_roster_entry(None, "nameless"),
    ]
    baseline_cases = [
        (
            b.make_baseline_row("Alex Marlow", {"rush_yards": "200"}, position="QB"),
            "passer",
            "team_and_position",
        ),
        (
            b.make_baseline_row("Alex Marlow", {"rush_yards": "1100"}, 1, "SF", "RB"),
            "runner",
            "team_and_position",
        ),
    ]
    adp_cases = [
        (b.adp_row("Alex Marlow", "1", team="FA", position="QB"), "passer", "position"),
        (b.adp_row("Alex Marlow", "1", team="Sf", position=None), "runner", "team"),
        (b.adp_row("ZOE QUINTERO", "1", team=None, position=None), "zoe", "name"),
        (b.adp_row("Joe Quintero", "1", team="SF", position="TE"), None, "unmatched"),
        (b.adp_row("Sam Twinning", "1"), None, "ambiguous"),
        (b.adp_row(None, "1"), None, "unmatched"),
    ]
    prop_line_cases = [
        (b.line("Alex Marlow", "Pass_TDs", "30.5"), "passer", "kind_of_stat"),
        (b.line("Alex Marlow", "Receptions", "40.5"), "runner", "kind_of_stat"),
        (b.line("Alex Marlow", "Rush_Yards", "250.5"), "passer", "projected_figure"),
        (b.line("Alex Marlow", "Rush_Yards", "950.5"), "runner", "projected_figure"),
        (b.line("Alex Marlow", "Rush_Yards", "OFF"), None, "ambiguous"),
        (b.line("Zoe Qiuntero", "Rec_TDs", "4.5"), "zoe", "kind_of_stat"),
        (b.line("Joe Quintero", "Rec_TDs", "4.5"), None, "unmatched"),
    ]
    tables = [
        (prop_line_cases, schemas.PROP_LINES),
        (baseline_cases, schemas.BASELINE_RAW),
        (adp_cases, schemas.ADP_RAW),
    ]
    input_dfs = [
        b.make_df(spark, [row for row, *_ in cases], schema) for cases, schema in tables
    ]
    linked_df = link_players(*input_dfs, b.make_df(spark, roster, schemas.PLAYERS))
    expected = [
        (row.get("row_id", row.get("line_id")), *link, row["player"] == "Zoe Qiuntero")
        for row, *link in baseline_cases + adp_cases + prop_line_cases
    ]
    assert_rows_equal(
        linked_df.select("row_id", "gsis_id", "matched_on", "respelled"), expected
    )


def test_short_names_are_corrected_only_for_confident_matches(spark):
    roster = [
        b.make_roster_entry(name, name)
        for name in ("Bo Tav", "Al Ray", "Al Roy", "Ty Zorn")
    ]
    expected = {"Bo Tev": "Bo Tav", "Al Rey": None, "Ty Zaln": None}
    adp_df = b.make_df(
        spark, [b.adp_row(name, "1") for name in expected], schemas.ADP_RAW
    )
    empty_dfs = b.make_df(spark, [], schemas.PROP_LINES), b.make_df(
        spark, [], schemas.BASELINE_RAW
    )
    linked_df = link_players(
        *empty_dfs, adp_df, b.make_df(spark, roster, schemas.PLAYERS)
    )
    assert_rows_equal(linked_df.select("player", "gsis_id"), expected.items())


def test_linking_preserves_row_counts_and_resolves_most_ids(spark, medium_dir):
    linked_pdf = names.link_players_across_sources(spark, medium_dir).toPandas()
    for table_name, table_pdf in linked_pdf.groupby("table_name"):
        assert len(table_pdf) == len(b.read_rows(medium_dir, table_name))
        assert table_pdf.gsis_id.notna().mean() > 0.85
