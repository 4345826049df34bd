"""Queries that parse and ingest saved pages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from blendrank.functions.markup import Layout, Selector
from blendrank.jobs import status
from blendrank.jobs.ingest import ingest, run_daily_ingest
from blendrank.operators.extract import extract_cards
from blendrank.plans.captures import line_cards, extract_list_rows, parse_captures
from blendrank.queries.common import output_folder, output_warehouse
from blendrank.sources.scratch import materialize
from blendrank.sources.tables import Tables

LINK_LIST = Layout(card=Selector("li"), fields={"link_text": Selector("a")})


def daily_ingest_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full daily ingest and return totals of the stored data per history and date."""
    captures_path = Tables(spark, data_dir).path("page_captures")
    return status.snapshot_totals(
        run_daily_ingest(spark, captures_path, output_folder(spark, output))
    )


def quarantine_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the daily ingest and count the quarantined pages, cards, cells and rows by date and reason."""
    captures_path = Tables(spark, data_dir).path("page_captures")
    return status.quarantine_counts(
        run_daily_ingest(spark, captures_path, output_folder(spark, output))
    )


def ingest_projections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load sportsbook and baseline pages into the projections history and return its contents."""
    warehouse = output_warehouse(spark, output)
    ingest(Tables(spark, data_dir).page_captures, warehouse, ["projections"])
    return warehouse.projections.read()


def ingest_adp(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load draft-list pages into the ADP history and return its contents."""
    warehouse = output_warehouse(spark, output)
    ingest(Tables(spark, data_dir).page_captures, warehouse, ["adp"])
    return warehouse.adp.read()


def extract_line_cards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract one row per sportsbook card, with the player, stat and line as strings."""
    with output_warehouse(spark, output).quarantine() as quarantine:
        return line_cards(_load_parsed_captures(spark, data_dir, "lines"), quarantine)


def extract_adp_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the rows of the draft-list pages, with values as strings."""
    with output_warehouse(spark, output).quarantine() as quarantine:
        return extract_list_rows(
            _load_parsed_captures(spark, data_dir, "adp"), "adp", quarantine
        )


def extract_baseline_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the rows of the baseline pages, with their eight stats as strings."""
    with output_warehouse(spark, output).quarantine() as quarantine:
        return extract_list_rows(
            _load_parsed_captures(spark, data_dir, "baseline"), "baseline", quarantine
        )


def extract_cards_by_selector(
    spark: SparkSession,
    data_dir: str,
    layout: Layout | Mapping = LINK_LIST,
    output: str | None = None,
) -> DataFrame:
    """Extract cards from any site's pages using custom selectors. Defaults to the first link of each list item."""
    if isinstance(layout, Mapping):
        layout = Layout.from_settings(layout)
    with output_warehouse(spark, output).quarantine() as quarantine:
        return extract_cards(
            Tables(spark, data_dir).pages.select("page_id", "html"), layout, quarantine
        )


def _load_parsed_captures(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return materialize(parse_captures(Tables(spark, data_dir).page_captures, [source]))
