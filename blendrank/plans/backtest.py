"""Simulate every league's draft from every seat and score the teams on actual season results.

Spark prunes each league's pool to the draftable players, whose count is bounded by the league rules. Only the
pick-by-pick simulation runs in Python, one league per group.
"""

from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    greatest,
    isnotnull,
    lit,
    rank,
    row_number,
)
from pyspark.sql.pandas.types import from_arrow_type

from blendrank.concurrency import run_concurrently
from blendrank.football import PLAYER_KEY, STARTER_SLOTS, STATS
from blendrank.functions import snake_draft
from blendrank.functions.numbers import round_for_comparison
from blendrank.functions.scoring import score
from blendrank.functions.snake_draft import simulate_draft
from blendrank.operators.joins import join_on
from blendrank.operators.reshape import top_per_key, union_batches
from blendrank.plans.draft import draft_sheet
from blendrank.plans.leagues import league_points
from blendrank.sources.scratch import materialize

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(snake_draft)

# Columns that each strategy sorts by, descending. All strategies then sort by ADP.
STRATEGIES = {"adp": (), "blend": ("points",), "baseline": ("baseline_points",)}

# A single task simulates all of a league's drafts, and the total pick count is quadratic in the number of teams.
MAX_TEAMS = 256

_PLAYER_KEY = ("league_id", *PLAYER_KEY)
_DRAFT_KEY = ("league_id", "seat", "strategy")


def draft_strategy_backtest(
    unpaired: DataFrame, adp: DataFrame, rules: DataFrame, results: DataFrame
) -> DataFrame:
    """Compute ``n_picks``, ``real_points`` and ``finish`` (rank among all seats) per league, seat and strategy.

    The seat follows the strategy while all others pick by lowest ADP. A player scores their best complete season
    result, or 0 if there is none. Raises ValueError if a league has more than ``MAX_TEAMS`` teams.
    """
    starters = col("teams").cast("long") * greatest(*STARTER_SLOTS.values())
    max_teams, max_starters = (
        max(value or 0, 0)
        for value in rules.agg(F.max("teams"), F.max(starters)).first()
    )
    if max_teams > MAX_TEAMS:
        raise ValueError(
            f"a league has {max_teams} teams; drafts are replayed for at most {MAX_TEAMS}"
        )
    pool = _candidate_players(unpaired, adp, rules, max_starters)
    teams = _simulate_drafts(
        rules,
        join_on(pool, _actual_points(pool, rules, results), _PLAYER_KEY, "left").fillna(
            {"earned": 0}
        ),
    )
    actual_points = round_for_comparison("earned")
    finish = rank().over(Window.partitionBy(*_DRAFT_KEY).orderBy(actual_points.desc()))
    standings = teams.select(
        *_DRAFT_KEY,
        "drafter",
        "n_picks",
        actual_points.alias("real_points"),
        finish.alias("finish"),
    )
    return standings.where("drafter = seat").drop("drafter")


def _strategy_sort_order(strategy: str) -> list[Column]:
    return [
        *map(desc_nulls_last, STRATEGIES[strategy]),
        *map(asc_nulls_last, ("adp", *PLAYER_KEY)),
    ]


def _candidate_players(
    unpaired: DataFrame, adp: DataFrame, rules: DataFrame, top_n: int
) -> DataFrame:
    """Return players in the ``top_n`` of their position under any strategy, with their rank for each strategy."""
    unpaired = materialize(unpaired.where(col("position").isin(*STARTER_SLOTS)))
    unblended = unpaired.withColumns(
        {f"{stat}_dk": lit(None).cast("double") for stat in STATS}
    )
    scoring_jobs = (
        partial(league_points, forecast, rules) for forecast in (unpaired, unblended)
    )
    points, baseline_points = run_concurrently(rules.sparkSession, *scoring_jobs)
    player_adp = (
        draft_sheet(unpaired, adp).where(isnotnull("adp")).select(*PLAYER_KEY, "adp")
    )
    pool = join_on(points, player_adp, PLAYER_KEY)
    pool = materialize(
        join_on(
            pool,
            baseline_points.withColumnRenamed("points", "baseline_points"),
            _PLAYER_KEY,
            "left",
        )
    )
    candidates = (
        top_per_key(
            pool, ["league_id", "position"], _strategy_sort_order(name), top_n, "place"
        )
        for name in STRATEGIES
    )
    league_window = Window.partitionBy("league_id")
    ranks = {
        f"{name}_rank": row_number().over(
            league_window.orderBy(*_strategy_sort_order(name))
        )
        for name in STRATEGIES
    }
    return materialize(
        union_batches(*candidates).drop("place").distinct().withColumns(ranks)
    )


def _actual_points(pool: DataFrame, rules: DataFrame, results: DataFrame) -> DataFrame:
    actuals = join_on(
        results.dropna(subset=list(STATS)),
        pool.select(*_PLAYER_KEY).join(rules, "league_id"),
        PLAYER_KEY,
    )
    return actuals.groupBy(*_PLAYER_KEY).agg(
        F.max(score({stat: f"w_{stat}" for stat in STATS})).alias("earned")
    )


def _simulate_drafts(rules: DataFrame, pool: DataFrame) -> DataFrame:
    """Simulate each draft and return the pick count and total points per ``drafter``."""

    def simulate_league(leagues: pa.Table, players: pa.Table) -> pa.Table:
        (league,) = leagues.to_pylist()
        slots = {position: league[column] for position, column in STARTER_SLOTS.items()}
        positions = players["position"].to_pylist()
        actual_points = players["earned"].to_numpy()
        rankings = {
            name: players[f"{name}_rank"].to_numpy().argsort().tolist()
            for name in STRATEGIES
        }
        seats, rows = range(1, league["teams"] + 1), []
        for seat in seats:
            for strategy in STRATEGIES:
                preferences = [
                    rankings[strategy if other_seat == seat else "adp"]
                    for other_seat in seats
                ]
                for drafter, team in zip(
                    seats, simulate_draft(positions, slots, preferences)
                ):
                    rows.append(
                        (
                            league["league_id"],
                            seat,
                            strategy,
                            drafter,
                            len(team),
                            actual_points[team].sum(),
                        )
                    )
        return pa.Table.from_struct_array(pa.array(rows, output_schema))

    types = pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.float64()
    output_schema = pa.struct(zip([*_DRAFT_KEY, "drafter", "n_picks", "earned"], types))
    by_league = rules.groupBy("league_id").cogroup(pool.groupBy("league_id"))
    return by_league.applyInArrow(simulate_league, from_arrow_type(output_schema))
