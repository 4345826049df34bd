"""Input and output helpers shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from blendrank.concurrency import run_concurrently
from blendrank.operators.partitions import SkewedKeys
from blendrank.plans.adp import latest_list, cast_adp
from blendrank.plans.projections import (
    build_projections,
    find_skewed_players,
    latest_inputs,
    unpaired_projections,
)
from blendrank.sources.scratch import make_scratch_path
from blendrank.sources.tables import Tables
from blendrank.sources.versioned import VersionedTable
from blendrank.sources.warehouse import Warehouse


def output_folder(spark: SparkSession, output: str | None) -> str:
    return output or make_scratch_path(spark, "query")


def output_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    return Warehouse(spark, output_folder(spark, output))


def publish(df: DataFrame, output: str | None, table_name: str) -> DataFrame:
    """Write ``df`` to the versioned table ``table_name`` and read it back."""
    table = VersionedTable(
        df.sparkSession,
        f"{output_folder(df.sparkSession, output)}/{table_name}",
        df.schema,
    )
    table.publish(df)
    return table.read()


def latest_projections(tables: Tables) -> DataFrame:
    """Build only the latest snapshot of the projections history."""
    return build_projections(*latest_inputs(tables.prop_lines, tables.baseline_raw))


def projections_with_skewed_keys(
    lines: DataFrame, baseline: DataFrame
) -> tuple[DataFrame, SkewedKeys]:
    """Return the projections history and the skewed keys that joins to it must handle separately."""
    skewed_keys = find_skewed_players(baseline)
    return build_projections(lines, baseline, crowds=skewed_keys), skewed_keys


def latest_unpaired_projections(
    tables: Tables, only_blended: bool = False
) -> DataFrame:
    return unpaired_projections(
        *latest_inputs(tables.prop_lines, tables.baseline_raw), only_blended
    )


def draft_day_snapshots(tables: Tables) -> list[DataFrame]:
    """Return the latest unpaired projections, and the latest ADP snapshot without its index and ranks."""
    return run_concurrently(
        tables.spark,
        lambda: latest_unpaired_projections(tables),
        lambda: cast_adp(latest_list(tables.adp_raw)),
    )
