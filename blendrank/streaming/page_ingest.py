"""Streaming ingestion of page captures into a warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from blendrank.jobs.dashboard_tables import DashboardTables
from blendrank.jobs.ingest import PageLoader
from blendrank.jobs.runs import RunLedger
from blendrank.sources.warehouse import Warehouse
from blendrank.streaming.runner import start_job


def start_page_ingest(
    captures: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the projections history of the warehouse at ``output``.

    Micro-batches use the same loader as the batch job, so the two jobs can alternate on one warehouse. Every date
    with a new page is rebuilt from all its pages so far, along with its quarantine partition.
    """
    warehouse = Warehouse(captures.sparkSession, output)
    loader = PageLoader(warehouse, projections=warehouse.projections)
    return start_job(
        captures,
        lambda batch_df, _batch_id: loader.load(batch_df),
        output,
        "page_ingest",
        interval,
    )


def start_live_warehouse(
    captures: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the entire warehouse at ``output``: the run ledger, both history tables and the dashboard tables.

    Each micro-batch is loaded as one delivery, so late-arriving pages repair the runs they belong to. The dashboard
    tables reuse the most recently supplied roster.
    """
    warehouse = Warehouse(captures.sparkSession, output)
    ledger = RunLedger(warehouse)
    dashboard_tables = DashboardTables(warehouse)

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ledger.load(batch_df, repair=True)
        dashboard_tables.update()

    return start_job(captures, handle_batch, output, "live_warehouse", interval)
