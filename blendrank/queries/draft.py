"""Draft-day queries, all based on the latest snapshots."""

from pyspark.sql import DataFrame, SparkSession

from blendrank.plans import backtest, draft, leagues
from blendrank.queries.common import draft_day_snapshots, latest_unpaired_projections
from blendrank.sources.tables import Tables


def draft_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per player, with the best available score in both leagues and the latest ADP."""
    return draft.draft_sheet(*draft_day_snapshots(Tables(spark, data_dir)))


def draft_value_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ADP rank with points rank to find undervalued and overvalued players."""
    return draft.draft_value_gap(draft_sheet(spark, data_dir))


def best_available_by_pick(
    spark: SparkSession, data_dir: str, picks: int = 150, choices: int = 3
) -> DataFrame:
    """Return the top players per position who are expected to be available at each pick."""
    return draft.best_available_by_pick(draft_sheet(spark, data_dir), picks, choices)


def cost_of_waiting(
    spark: SparkSession, data_dir: str, teams: int = 12, picks: int = 150
) -> DataFrame:
    """Estimate the points lost at each position by waiting until the same team's next pick in a snake draft."""
    return draft.cost_of_waiting(draft_sheet(spark, data_dir), teams, picks)


def team_position_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum projected points by team and position, with subtotals."""
    return draft.team_position_totals(draft_sheet(spark, data_dir))


def position_tiers(spark: SparkSession, data_dir: str, tiers: int = 6) -> DataFrame:
    """Group each position's players into tiers of similar projected points."""
    return draft.position_tiers(draft_sheet(spark, data_dir), tiers)


def similar_players(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Find each player's nearest neighbors by projected stats within the same position."""
    return draft.similar_players(Tables(spark, data_dir).baseline_raw, n)


def score_all_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank the latest projections under each league's rules."""
    tables = Tables(spark, data_dir)
    return leagues.score_all_leagues(
        latest_unpaired_projections(tables), tables.league_rules
    )


def value_over_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's points above the best non-starter at the same position, per league."""
    tables = Tables(spark, data_dir)
    return leagues.value_over_replacement(
        latest_unpaired_projections(tables), tables.league_rules
    )


def draft_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest drafting by blend, baseline or ADP against actual season results, for each league and draft slot."""
    tables = Tables(spark, data_dir)
    return backtest.draft_strategy_backtest(
        *draft_day_snapshots(tables), tables.league_rules, tables.season_results
    )
