"""Build and publish the dashboard tables from the stored histories and the roster."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from blendrank.concurrency import run_concurrently
from blendrank.plans.dashboard import board, player_directory
from blendrank.plans.identity import roster_entries
from blendrank.plans.stored_summary import summary_by_name
from blendrank.sources.roster import read_roster
from blendrank.sources.versioned import VersionedTable
from blendrank.sources.warehouse import Warehouse


def refresh_dashboard(
    spark: SparkSession,
    warehouse_path: str,
    roster_path: str,
    output_path: str,
    roster_format: str = "parquet",
) -> dict[str, VersionedTable]:
    """Read the warehouse and the roster, and publish the dashboard tables under ``output_path``."""
    warehouse = Warehouse(spark, warehouse_path)
    roster = read_roster(spark, roster_path, roster_format)
    return publish_dashboard(
        warehouse.adp.read(), warehouse.projections.read(), roster, output_path
    )


def publish_dashboard(
    adp: DataFrame, projections: DataFrame, roster: DataFrame, output_path: str
) -> dict[str, VersionedTable]:
    """Replace both boards, the summary and the directory. Each table switches to its new version atomically."""
    spark = adp.sparkSession
    builders = {
        "projections_board": partial(board, projections),
        "adp_board": partial(board, adp),
        "player_summary": lambda: summary_by_name(
            adp, projections, roster_entries(roster)
        ).drop("was_listed"),
        "player_directory": partial(player_directory, adp, roster),
    }

    def publish(name: str) -> VersionedTable:
        df = builders[name]()
        table = VersionedTable(spark, f"{output_path}/{name}", df.schema)
        table.publish(df)
        return table

    return dict(
        zip(
            builders,
            run_concurrently(spark, *(partial(publish, name) for name in builders)),
        )
    )
