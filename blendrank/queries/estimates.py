"""Low-cost approximate queries for very large snapshots."""

from pyspark.sql import DataFrame, SparkSession

from blendrank.plans import estimates
from blendrank.queries.common import publish
from blendrank.sources.tables import Tables


def approx_adp_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overall rank of each ADP value on each date."""
    return estimates.approx_adp_ranks(Tables(spark, data_dir).adp_raw)


def approx_distinct_players(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each source's daily and cumulative distinct player counts from stored sketches."""
    tables = Tables(spark, data_dir).by_name("prop_lines", "baseline_raw", "adp_raw")
    return estimates.approx_distinct_players(
        publish(estimates.player_sketches(tables), output, "player_sketches")
    )


def approx_line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, middle and upper line quantiles for each stat and date."""
    return estimates.approx_line_quantiles(Tables(spark, data_dir).prop_lines)
