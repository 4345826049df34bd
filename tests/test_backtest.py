"""Draft backtest tests, with a reference implementation that simulates each pick over the full player pool."""

from itertools import count
from operator import itemgetter

import pytest

from blendrank.football import PLAYER_KEY, STARTER_SLOTS, STATS
from blendrank.queries import sql
from blendrank.queries.draft import draft_strategy_backtest
from tests.builders import SCHEMAS, read_rows, write_tables
from tests.compare import connect_duckdb

get_identity = itemgetter(*PLAYER_KEY)


def run_reference_sql(data_dir: str, query_name: str) -> list[dict]:
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql.definition(query_name))
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def get_best_scores(
    rows: list[dict], league: dict, suffix: str = ""
) -> dict[tuple, float]:
    complete_rows = [
        row for row in rows if all(row[stat + suffix] is not None for stat in STATS)
    ]
    scores = [
        (
            get_identity(row),
            sum(row[stat + suffix] * league[f"w_{stat}"] for stat in STATS),
        )
        for row in complete_rows
    ]
    return {
        player: round(score, 6) for player, score in sorted(scores, key=itemgetter(1))
    }


def simulate_reference_draft(
    league: dict, by_adp: list[dict], seat: int, strategy: str
) -> tuple:
    by_points = sorted(
        by_adp, key=lambda player: (player[strategy] is None, -(player[strategy] or 0))
    )
    teams = {team_no: [] for team_no in range(1, league["teams"] + 1)}
    drafted = set()
    for round_index in count():
        n_drafted = len(drafted)
        for team_no in sorted(teams, reverse=round_index % 2 == 1):
            filled_slots = [player["position"] for player in teams[team_no]]
            open_positions = {
                position
                for position, slots in STARTER_SLOTS.items()
                if filled_slots.count(position) < league[slots]
            }
            ranked_players = (
                by_points if team_no == seat and strategy != "adp" else by_adp
            )
            if pick := next(
                (
                    p
                    for p in ranked_players
                    if id(p) not in drafted and p["position"] in open_positions
                ),
                None,
            ):
                teams[team_no].append(pick)
                drafted.add(id(pick))
        if len(drafted) == n_drafted:
            break
    totals = {
        team_no: round(sum(player["earned"] for player in team), 6)
        for team_no, team in teams.items()
    }
    return (
        len(teams[seat]),
        totals[seat],
        1 + sum(total > totals[seat] for total in totals.values()),
    )


@pytest.fixture
def playable_dir(awkward_dir, tmp_path) -> str:
    """The edge-case tables with league size capped at 30 teams."""
    tables = {name: read_rows(awkward_dir, name) for name in SCHEMAS}
    rules = [
        league | {"teams": min(league["teams"], 30)}
        for league in tables["league_rules"]
    ]
    return write_tables(tmp_path, **tables | {"league_rules": rules})


def test_rejects_league_with_too_many_teams(spark, awkward_dir):
    with pytest.raises(ValueError, match="at most 256"):
        draft_strategy_backtest(spark, awkward_dir)
