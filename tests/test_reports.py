"""Test reports on small datasets against hand-calculated results."""

import pytest

from blendrank.football import STARTER_SLOTS, STATS
from blendrank.plans.leagues import league_points
from blendrank.queries.catalog import QUERIES
from blendrank.queries.common import latest_unpaired_projections
from blendrank.sources.tables import Tables
from tests import builders as b
from tests.builders import day
from tests.compare import assert_rows_equal

# Ann's line is 10 on day 1 (latest capture wins) and day 2, missing on day 3, 12 on day 4 and 10 on day 6.
MOVING_LINE = [
    b.line("Ann", "Ints", "10", on=1, minute=5),
    *(
        b.line("Ann", "Ints", value, on)
        for on, value in enumerate(["99", "10", "0", "12", "OFF", "10"], start=1)
    ),
]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, tables: dict, **parameters):
        return QUERIES[name](spark, b.write_tables(tmp_path, **tables), **parameters)

    return run_report


def make_receiving_baseline(player: str, receptions: int, position: str = "WR") -> dict:
    """Build a baseline row that scores 0.5 points per reception in league 1 and 1 point in league 2."""
    return b.make_baseline_row(
        player, {"receptions": str(receptions)}, position=position
    )


def make_season_result(player: str, receptions: int, position: str = "WR") -> dict:
    stats = dict.fromkeys(STATS, 0) | {"receptions": receptions}
    return {
        "result_id": receptions,
        "player": player,
        "team": "Buf",
        "position": position,
        **stats,
    }


def make_league_rules(
    league_id: int, teams: int, per_reception: float, **slots: int
) -> dict:
    weights = {f"w_{stat}": 0.0 for stat in STATS} | {"w_receptions": per_reception}
    starters = dict.fromkeys(STARTER_SLOTS.values(), 0) | slots
    return {
        "league_id": league_id,
        "league_name": "Made up",
        "teams": teams,
        **starters,
        **weights,
    }


def test_line_movement(report):
    expected = [("Ann", "Ints", 10.0, 10.0, 10.0, 12.0, 4, 2, day(6))]
    assert_rows_equal(report("line_movement", {"prop_lines": MOVING_LINE}), expected)


def test_line_validity_periods(report):
    periods_df = report("line_validity_periods", {"prop_lines": MOVING_LINE}).drop(
        "player", "stat"
    )
    expected = [
        (day(1), day(4), day(2), 10.0, 2),
        (day(4), day(6), day(4), 12.0, 1),
        (day(6), None, day(6), 10.0, 1),
    ]
    assert_rows_equal(periods_df, expected)


def test_outlier_lines(report):
    # The median is 10. Lines at exactly half or twice the median are not outliers, and duplicates count once.
    lines = [
        b.line("Ann", "Ints", value) for value in ("4.9", "5", "9", "11", "20", "20.5")
    ]
    outliers_df = report(
        "outlier_lines",
        {"prop_lines": lines + lines[-1:] * 9 + [b.line("Ann", "Ints", "0")]},
    )
    assert_rows_equal(
        outliers_df.select("line", "median_line"), [(4.9, 10.0), (20.5, 10.0)]
    )


def test_market_edge(report):
    tables = {
        "baseline_raw": [
            make_receiving_baseline("Ann", 50),
            make_receiving_baseline("Bo", 60),
            make_receiving_baseline("Cy", 70),
            make_receiving_baseline("No line", 80),
        ],
        "prop_lines": [
            b.line(name, "Receptions", line)
            for name, line in (("Ann", "60"), ("Bo", "70"), ("Cy", "66"))
        ],
    }
    expected = [
        ("Ann", 5.0, 10.0, 1.5),
        ("Bo", 5.0, 10.0, 1.5),
        ("Cy", -2.0, -4.0, 3.0),
    ]
    assert_rows_equal(
        report("market_edge", tables).select(
            "player", "edge_l1", "edge_l2", "edge_rank"
        ),
        expected,
    )


def test_value_over_replacement(report):
    # Two receivers start, so the third sets the replacement level. The only tight end is their own replacement.
    receivers = [
        make_receiving_baseline(name, n)
        for name, n in (("Ann", 90), ("Bo", 70), ("Cy", 70), ("Di", 40))
    ]
    rules = [make_league_rules(1, 2, 1, wr_slots=1, te_slots=1)]
    tables = {
        "baseline_raw": [*receivers, make_receiving_baseline("Ed", 30, "TE")],
        "league_rules": rules,
    }
    result_df = report("value_over_replacement", tables).select(
        "player", "replacement_points", "surplus", "surplus_rank"
    )
    expected = [
        ("Ann", 70, 20, 1),
        ("Bo", 70, 0, 3),
        ("Cy", 70, 0, 3),
        ("Di", 70, -30, 5),
        ("Ed", 30, 0, 3),
    ]
    assert_rows_equal(result_df, expected)


def test_league_points_across_multiple_shards(spark, tmp_path):
    rules = [
        make_league_rules(league_id, 2, per_reception=league_id)
        for league_id in range(7)
    ]
    tables = Tables(
        spark,
        b.write_tables(
            tmp_path,
            baseline_raw=[make_receiving_baseline("Ann", 3)],
            league_rules=rules,
        ),
    )
    points_df = league_points(
        latest_unpaired_projections(tables), tables.league_rules, leagues_per_shard=2
    )
    assert_rows_equal(
        points_df.select("league_id", "points"),
        [(league_id, 3 * league_id) for league_id in range(7)],
    )


def test_stale_page_captures(report):
    original = b.make_capture("adp", "same", page_no=2)
    stale = b.make_capture("adp", "same", page_no=1, minute=1)
    recaptured = b.make_capture("adp", "same", page_no=2, minute=2)
    unrelated = [
        b.make_capture("adp", "same", on=2, page_no=3),
        b.make_capture("baseline", "same"),
        b.make_capture("adp", "same "),
    ]
    result_df = report(
        "stale_page_captures",
        {"page_captures": [stale, stale, original, recaptured, *unrelated]},
    )
    assert_rows_equal(
        result_df.select("capture_id", "original_id"),
        [(stale["capture_id"], original["capture_id"])],
    )


def test_roster_match_audit(report):
    entries = [
        ("A.J.", "1"),
        ("AJ", "1"),
        ("Bo", "2"),
        ("Bo", "3"),
        ("Cy", None),
        ("Di", "4", "SF"),
    ]
    adp_rows = [b.adp_row(name, "--") for name in ("A.J", "Bo", "Bo", "Cy", "Di", "Ed")]
    audit_df = report(
        "roster_match_audit",
        {
            "adp_raw": adp_rows,
            "players": [b.make_roster_entry(*entry) for entry in entries],
        },
    )
    expected = [
        ("AJ", 2, 1, "matched"),
        ("Bo", 2, 2, "ambiguous"),
        ("Cy", 1, 0, "no_id"),
    ]
    assert_rows_equal(
        audit_df.drop("team", "position"),
        [*expected, ("Di", 0, 0, "name_only"), ("Ed", 0, 0, "unknown")],
    )


def test_adp_accuracy(report):
    # Drafted 1, 2, 3 and finished 2, 1, 3: Spearman's correlation is 1 - 6 * 2 / (3 * 8).
    tables = {
        "adp_raw": [
            b.adp_row(name, adp)
            for name, adp in (("Ann", "1"), ("Ann", "99"), ("Bo", "5"), ("Cy", "9"))
        ],
        "season_results": [
            make_season_result("Ann", 80),
            make_season_result("Bo", 90),
            make_season_result("Cy", 10),
            make_season_result("Unlisted", 99),
        ],
    }
    assert_rows_equal(report("adp_accuracy", tables), [(day(1), "WR", 3, 2 / 3, 0.5)])


def test_cost_of_waiting(report):
    # Two-team snake draft: one team picks 1 and 4, the other 2 and 3. Ann is available through pick 1, Bo 2 and Cy 3.
    tables = {
        "baseline_raw": [
            make_receiving_baseline("Ann", 100),
            make_receiving_baseline("Bo", 80),
            make_receiving_baseline("Cy", 50),
        ],
        "adp_raw": list(map(b.adp_row, ("Ann", "Bo", "Cy"), ("1.9", "2", "3.5"))),
    }
    costs_df = report("cost_of_waiting", tables, teams=2, picks=4)
    assert_rows_equal(
        costs_df,
        [
            (1, 4, "WR", "Ann", 50.0, None, None, None),
            (2, 3, "WR", "Bo", 40.0, "Cy", 25.0, 15.0),
        ],
    )


def test_weighted_blend_board(report):
    # A line weight of 0.25 gives 0.75 * 40 + 0.25 * 80 = 50 receptions.
    lines = [b.line("Ann", "Receptions", "80")]
    tables = {
        "baseline_raw": [
            make_receiving_baseline("Ann", 40),
            make_receiving_baseline("Bo", 10),
        ],
        "prop_lines": lines,
    }
    board_df = report("weighted_blend_board", tables, line_weights={"receptions": 0.25})
    assert_rows_equal(
        board_df.select("player", "baseline_points", "weighted_points"),
        [("Ann", 20, 25), ("Bo", 5, 5)],
    )


def test_draft_strategy_backtest(report):
    # ADP ranks Ann, Bo, Cy; the baseline Bo, Ann, Cy; the blend Cy first. Di is the only tight end and has no result.
    tables = {
        "baseline_raw": [
            make_receiving_baseline("Ann", 50),
            make_receiving_baseline("Bo", 60),
            make_receiving_baseline("Cy", 40),
            make_receiving_baseline("Di", 1, "TE"),
        ],
        "prop_lines": [b.line("Cy", "Receptions", "90")],
        "adp_raw": [
            *map(b.adp_row, ("Ann", "Bo", "Cy"), "123"),
            b.adp_row("Di", "4", position="TE"),
        ],
        "season_results": [
            make_season_result("Ann", 10),
            make_season_result("Bo", 20),
            make_season_result("Cy", 30),
            make_season_result("Cy", 5),
        ],
        "league_rules": [
            make_league_rules(1, 2, 1, wr_slots=1, te_slots=1),
            make_league_rules(2, 1, 1, qb_slots=1),
        ],
    }
    expected = [
        *[
            (1, 1, "adp", 1, 10, 2),
            (1, 1, "baseline", 1, 20, 1),
            (1, 1, "blend", 1, 30, 1),
        ],
        *[
            (1, 2, "adp", 2, 20, 1),
            (1, 2, "baseline", 2, 20, 1),
            (1, 2, "blend", 2, 30, 1),
        ],
        *[(2, 1, strategy, 0, 0, 1) for strategy in ("adp", "baseline", "blend")],
    ]
    assert_rows_equal(report("draft_strategy_backtest", tables), expected)
