"""Test a small synthetic two-day dataset against hand-calculated results."""

import pytest

from blendrank import schemas
from blendrank.football import LEAGUES, STATS
from blendrank.plans import dashboard
from blendrank.plans.adp import build_adp
from blendrank.plans.projections import build_projections
from blendrank.sources.scratch import materialize
from tests.builders import (
    adp_row,
    make_baseline_row,
    day,
    make_df,
    line,
    make_roster_entry,
)
from tests.compare import assert_rows_equal

BASELINE = [
    ("Q.B. Alder", "Buf", "QB", "30 4000 10 500 5 0 0 0"),
    ("Rae Birch", "SF", "RB", "0 0 0 1000 8 60 500 3"),
    ("Wren Cedar", "Min", "WR", "0 0 0 0 0 100 1400 9"),
    ("T.E. Dogwood", "KC", "TE", "0 0 0 0 0 80 900 7"),
]
LINES = [
    ("Q.B. Alder", "Pass_Yards", "4250.5"),
    ("Q.B. Alder", "Pass_TDs", "32.5"),
    ("Rae Birch", "Rush_Yards", "900.5"),
    ("Rae Birch", "Rush_TDs", "0"),
    ("TE Dogwood", "Rec_Yards", "950.5"),
    ("Ola Elm", "Receptions", "50.5"),
]
ADP_HISTORY = [
    (0, "Wren Cedar", "Min", "WR", 1.5, day(1), 1.0, 1.0),
    (1, "Rae Birch", "SF", "RB", 2.5, day(1), 1.5, 2.5),
    (2, "Remy Fir", "Dal", "RB", 2.5, day(1), 1.5, 2.5),
    (3, "T.E. Dogwood", "KC", "TE", 6.0, day(1), 1.0, 4.0),
    (4, "Q.B. Alder", "Buf", "QB", 20.0, day(1), 1.0, 5.0),
    (0, "Rae Birch", "SF", "RB", 1.8, day(2), 1.0, 1.0),
    (1, "Wren Cedar", "Min", "WR", 2.0, day(2), 1.0, 2.0),
    (2, "Remy Fir", "Dal", "RB", 3.1, day(2), 2.0, 3.0),
    (3, "T.E. Dogwood", "KC", "TE", 6.0, day(2), 1.0, 4.0),
    (4, "Q.B. Alder", "Buf", "QB", 18.4, day(2), 1.0, 5.0),
]
ROSTER = [
    ("QB Alder", "ID-1", "BUF", "QB"),
    ("Rae Birch", "ID-2", "SF", "RB"),
    ("Rae Birch", "ID-3", "SF", "RB"),
    ("Wren Cedar", "ID-4", "MIN", "WR"),
    ("T.E. Dogwood", "ID-5", "DEN", "TE"),
]


@pytest.fixture(scope="module")
def inputs(spark):
    lines = [line(*fields, on=2) for fields in LINES]
    baseline = [
        make_baseline_row(
            player, dict(zip(STATS, stat_values.split())), 2, team, position
        )
        for player, team, position, stat_values in BASELINE
    ]
    return make_df(spark, lines, schemas.PROP_LINES), make_df(
        spark, baseline, schemas.BASELINE_RAW
    )


@pytest.fixture(scope="module")
def projections(inputs):
    return materialize(build_projections(*inputs))


@pytest.fixture(scope="module")
def adp(spark):
    rows = [
        adp_row(player, str(value), date.day, team, position, row_no=index)
        for index, player, team, position, value, date, _, _ in ADP_HISTORY
    ]
    return materialize(build_adp(make_df(spark, rows[::-1], schemas.ADP_RAW)))


@pytest.fixture(scope="module")
def roster(spark):
    return make_df(
        spark, [make_roster_entry(*entry) for entry in ROSTER], schemas.PLAYERS
    )


def test_scores(projections):
    score_columns = [
        "espn_projections_l1",
        "espn_projections_l2",
        "vegas_projections_l1",
        "vegas_projections_l2",
    ]
    # Birch's 0 line falls back to the baseline, Cedar has no lines, Dogwood's name doesn't match and Elm has only lines.
    expected = [
        ("Q.B. Alder", 400.0, 340.0, 425.02, 360.02),
        ("Rae Birch", 246.0, 276.0, 236.05, 266.05),
        ("Wren Cedar", 244.0, 294.0, None, None),
        ("T.E. Dogwood", 172.0, 212.0, None, None),
    ]
    assert projections.schema == schemas.PROJECTIONS_HISTORY
    assert_rows_equal(
        dashboard.board(projections, ["player", *score_columns]), expected
    )


def test_scoring_weights_are_configurable(inputs):
    scored_df = build_projections(
        *inputs, leagues={"passing": {"pass_tds": 10}, "l2": LEAGUES["l2"]}
    )
    qb_df = scored_df.filter("position = 'QB'")
    assert_rows_equal(
        qb_df.select("espn_projections_passing", "vegas_projections_passing"),
        [(300.0, 325.0)],
    )


def test_index_and_ranks(adp):
    assert adp.schema == schemas.ADP_HISTORY
    assert_rows_equal(adp, ADP_HISTORY)


def test_duplicate_roster_join_keys_fan_out_summary_rows(adp, projections, roster):
    summary_df = dashboard.player_summary(adp, projections, roster)
    assert (summary_df.count(), len(summary_df.columns)) == (12, 29)


def test_second_run_on_same_date_quadruples_summary_rows(adp, projections, roster):
    summary_df = dashboard.player_summary(
        adp.union(adp), projections.union(projections), roster
    )
    assert summary_df.filter(f"player = 'QB Alder' AND date = '{day(2)}'").count() == 4


def test_players_without_an_id_share_one_directory_entry(adp, roster):
    directory_df = dashboard.player_directory(adp, roster)
    expected = [
        ("ID-1", "QB Alder"),
        ("ID-2", "Rae Birch"),
        ("ID-3", "Rae Birch"),
        ("ID-4", "Wren Cedar"),
    ]
    assert_rows_equal(
        directory_df.select("gsis_id", "player"), [*expected, (None, "Remy Fir")]
    )
    player_ids_df = dashboard.lookup_player_ids(
        directory_df, ["Rae Birch", "Remy Fir", "Nobody"]
    )
    assert_rows_equal(
        player_ids_df, [("Rae Birch", 2, "ID-2,ID-3"), ("Remy Fir", 0, None)]
    )


def test_trend(adp, projections, roster):
    expected = [
        (1, "QB Alder", day(1), 20.0, 5.0, 1.0),
        (2, "QB Alder", day(2), 18.4, 5.0, 1.0),
    ]
    assert_rows_equal(
        dashboard.player_trend(adp, projections, roster, "QB Alder"), expected
    )
    assert_rows_equal(dashboard.player_trend(adp, projections, roster, "qb alder"), [])
