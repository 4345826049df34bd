"""Queries on line and ADP movement, and on how the forecasts compare with each other and with season results."""

from pyspark.sql import DataFrame, SparkSession

from blendrank.plans import accuracy, adp_trends, lines, market
from blendrank.plans.adp import cast_adp, with_adp_ranks
from blendrank.plans.projections import unpaired_projections
from blendrank.queries.common import publish
from blendrank.sources.tables import Tables


def market_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players on each date by how far the sportsbook's projection exceeds the baseline's."""
    return market.market_edge(_load_blended_projections(Tables(spark, data_dir)))


def line_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the blend comes from the sportsbook and how much falls back to the baseline."""
    tables = Tables(spark, data_dir)
    return market.line_coverage(
        lines.pivot_lines(tables.prop_lines), tables.baseline_raw
    )


def source_gap_by_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the difference between the sportsbook and the baseline, by date, position and stat."""
    tables = Tables(spark, data_dir)
    return market.source_gap_by_stat(
        lines.pivot_lines(tables.prop_lines), tables.baseline_raw
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of blended and baseline scores against actual season results, by date and position."""
    tables = Tables(spark, data_dir)
    return accuracy.forecast_accuracy(
        _load_blended_projections(tables), tables.season_results
    )


def adp_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well draft order predicted actual season results, by date and position."""
    tables = Tables(spark, data_dir)
    return accuracy.adp_accuracy(cast_adp(tables.adp_raw), tables.season_results)


def lines_lead_draft_position(
    spark: SparkSession, data_dir: str, max_lag_days: int = 3
) -> DataFrame:
    """Measure whether changes in the blended score lead changes in ADP, and by how many days."""
    tables = Tables(spark, data_dir)
    return market.lines_lead_draft_position(
        _load_blended_projections(tables), cast_adp(tables.adp_raw), max_lag_days
    )


def line_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each line moved from its opening value to its latest value."""
    return lines.line_movement(Tables(spark, data_dir).prop_lines)


def line_validity_periods(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return the validity periods of each line."""
    return publish(
        lines.line_validity_periods(Tables(spark, data_dir).prop_lines),
        output,
        "line_periods",
    )


def carry_forward_lines(
    spark: SparkSession, data_dir: str, max_age_days: int = 7
) -> DataFrame:
    """Return the recent lines that could forward-fill a missing tab or card."""
    tables = Tables(spark, data_dir)
    return lines.carry_forward_lines(
        lines.pivot_lines(tables.prop_lines), tables.baseline_raw, max_age_days
    )


def adp_trends_all_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every player's ADP time series, with ranks, daily change and a seven-day moving average."""
    return adp_trends.adp_trends(
        with_adp_ranks(cast_adp(Tables(spark, data_dir).adp_raw))
    )


def adp_risers_and_fallers(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Rank players by their ADP change over the last ``days`` days."""
    return adp_trends.adp_risers_and_fallers(Tables(spark, data_dir).adp_raw, days)


def draft_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who entered the draft list, left it or changed team between consecutive snapshots."""
    return adp_trends.draft_list_changes(Tables(spark, data_dir).adp_raw)


def _load_blended_projections(tables: Tables) -> DataFrame:
    return unpaired_projections(
        tables.prop_lines, tables.baseline_raw, only_blended=True
    )
