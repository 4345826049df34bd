"""Data-quality reports on pages, rows and joins."""

from pyspark.sql import DataFrame, SparkSession

from blendrank.football import STATS
from blendrank.plans import join_audits, page_audits, row_audits
from blendrank.plans.adp import cast_adp
from blendrank.plans.projections import projection_counts
from blendrank.sources.tables import Tables


def page_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every saved page for missing HTML, malformed cards, short lists and misaligned fields."""
    return page_audits.page_validation_report(Tables(spark, data_dir).page_captures)


def capture_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sportsbook tabs and list pages that each run failed to save."""
    return page_audits.capture_completeness(Tables(spark, data_dir).page_captures)


def stale_page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages saved before the site finished switching, leaving stale content under a new label or page number."""
    return page_audits.stale_page_captures(Tables(spark, data_dir).page_captures)


def bad_number_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report unparseable values in numeric columns. With ``strict``, any such value raises an error."""
    tables = Tables(spark, data_dir)
    numeric_columns = {
        "prop_lines": (tables.prop_lines, ["value"]),
        "baseline_raw": (tables.baseline_raw, STATS),
        "adp_raw": (tables.adp_raw, ["adp"]),
    }
    return row_audits.bad_number_report(numeric_columns, strict)


def repeated_line_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (player, date, stat) cells with duplicate cards, whether their values agree or conflict."""
    return row_audits.repeated_line_cells(Tables(spark, data_dir).prop_lines)


def outlier_lines(spark: SparkSession, data_dir: str, factor: float = 2.0) -> DataFrame:
    """Find lines that are far from the player's median line for that stat."""
    return row_audits.outlier_lines(Tables(spark, data_dir).prop_lines, factor)


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each captured table's latest date, missing days, duplicate deliveries and late-arriving rows."""
    tables = Tables(spark, data_dir).by_name(
        "prop_lines", "baseline_raw", "adp_raw", "page_captures"
    )
    return row_audits.feed_freshness(tables)


def unmatched_line_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sportsbook names that the blend drops because they are missing or spelled differently in the baseline."""
    tables = Tables(spark, data_dir)
    return join_audits.unmatched_line_players(tables.prop_lines, tables.baseline_raw)


def roster_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each draft-list player matches one roster id, several or none."""
    tables = Tables(spark, data_dir)
    return join_audits.roster_match_audit(tables.adp_raw, tables.players)


def summary_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join fan-out in the player summary caused by repeat runs, duplicate rows and players who share a name."""
    tables = Tables(spark, data_dir)
    counts = projection_counts(tables.prop_lines, tables.baseline_raw)
    return join_audits.summary_fanout_audit(
        cast_adp(tables.adp_raw), counts, tables.players
    )
