"""Queries for the dashboard's views.

Each builds only the part of a history that it displays, from the extracted rows. Given a ``warehouse`` path, it reads
the stored histories instead, including dates ingested from pages, and takes only the roster from the input tables.
"""

from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, countDistinct, lit

from blendrank.concurrency import run_concurrently
from blendrank.football import PLAYER_KEY
from blendrank.functions.dates import date_range
from blendrank.jobs.backfill import backfill
from blendrank.jobs.dashboard_tables import DashboardTables
from blendrank.jobs.ingest import ingest
from blendrank.jobs.refresh import refresh_dashboard
from blendrank.jobs.serve import StoredDashboard
from blendrank.operators.columns import select_columns, add_constant_columns
from blendrank.operators.reshape import union_batches
from blendrank.operators.views import search_many, sorted_page
from blendrank.plans import dashboard
from blendrank.plans.adp import (
    build_adp,
    latest_list,
    cast_adp,
    with_adp_ranks,
    with_list_order,
)
from blendrank.plans.identity import filter_by_player
from blendrank.queries.common import (
    latest_projections,
    output_warehouse,
    projections_with_skewed_keys,
)
from blendrank.sources.tables import Tables
from blendrank.sources.warehouse import Warehouse

FEATURED_PLAYER = "DJ Quorvane"
SAVED_SEARCHES = ("quor QB", "j. wr", "AN")
PROJECTIONS_SORT_ORDER = ("-vegas_projections_l1", "-espn_projections_l1", *PLAYER_KEY)

_SESSION_COLUMNS = (
    *(
        "request",
        "search_text",
        "point_no",
        "place",
        *PLAYER_KEY,
        "date",
        "adp",
        "overall_rank",
        "position_rank",
    ),
    *("espn_projections_l1", "vegas_projections_l1", "n_ids", "gsis_ids"),
)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill both histories, publish the four dashboard tables from them, and return the size of each."""
    tables = Tables(spark, data_dir)
    warehouse = output_warehouse(spark, output)
    backfill(tables, warehouse)
    published = refresh_dashboard(
        spark, warehouse.root, tables.path("players"), f"{warehouse.root}/dashboard"
    )
    metrics = [
        count("*").alias("n_rows"),
        countDistinct("player").alias("n_players"),
        *date_range(),
    ]
    return union_batches(
        *(
            table.read().agg(lit(name).alias("table_name"), *metrics)
            for name, table in published.items()
        )
    )


def serve_stored_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load both histories from rows and pages, then serve a trend, a search, a sorted page and an id lookup."""
    tables = Tables(spark, data_dir)
    warehouse = output_warehouse(spark, output)
    backfill(tables, warehouse)
    ingest(tables.page_captures, warehouse)
    DashboardTables(warehouse).update(tables.players)
    queries = (board_search, player_trend, board_sorted_page, lookup_player_ids)
    results = run_concurrently(
        spark,
        *(
            partial(query, spark, data_dir, warehouse=warehouse.root)
            for query in queries
        ),
    )
    labelled = [
        add_constant_columns(df, request=query.__name__)
        for query, df in zip(queries, results)
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    ).select(*_SESSION_COLUMNS)


def projections_board(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = dashboard.PROJECTIONS_BOARD,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the latest projections. ``columns`` can select any of the history's columns."""
    if warehouse:
        return _open_stored_dashboard(spark, data_dir, warehouse).projections_board(
            columns
        )
    return select_columns(latest_projections(Tables(spark, data_dir)), columns)


def adp_board(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = dashboard.ADP_BOARD,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the latest draft positions. ``columns`` can select any of the history's columns."""
    if warehouse:
        return _open_stored_dashboard(spark, data_dir, warehouse).adp_board(columns)
    return build_adp(latest_list(Tables(spark, data_dir).adp_raw), columns=columns)


def board_search(
    spark: SparkSession,
    data_dir: str,
    texts: Sequence[str] = SAVED_SEARCHES,
    columns: Sequence[str] = PLAYER_KEY,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the ADP board rows that match each search string, ignoring case."""
    return search_many(adp_board(spark, data_dir, warehouse=warehouse), texts, columns)


def board_sorted_page(
    spark: SparkSession,
    data_dir: str,
    order_by: Sequence[str] = PROJECTIONS_SORT_ORDER,
    page: int = 2,
    page_size: int = 10,
    warehouse: str | None = None,
) -> DataFrame:
    """Return one page of the sorted projections board. A leading ``-`` sorts a column in descending order."""
    return sorted_page(
        projections_board(spark, data_dir, warehouse=warehouse),
        order_by,
        page,
        page_size,
    )


def player_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the full ADP history to its projections and roster ids."""
    tables = Tables(spark, data_dir)
    adp, (projections, skewed_keys) = run_concurrently(
        spark,
        lambda: build_adp(tables.adp_raw),
        lambda: projections_with_skewed_keys(tables.prop_lines, tables.baseline_raw),
    )
    return dashboard.player_summary(adp, projections, tables.players, skewed_keys)


def player_trend(
    spark: SparkSession,
    data_dir: str,
    player: str = FEATURED_PLAYER,
    warehouse: str | None = None,
) -> DataFrame:
    """Return one player's ADP and ranks over time. Pass the name without periods."""
    if warehouse:
        return _open_stored_dashboard(spark, data_dir, warehouse).player_trend(player)
    tables = Tables(spark, data_dir)
    adp, (projections, skewed_keys) = run_concurrently(
        spark,
        lambda: with_list_order(with_adp_ranks(cast_adp(tables.adp_raw))),
        lambda: projections_with_skewed_keys(
            filter_by_player(tables.prop_lines, player),
            filter_by_player(tables.baseline_raw, player),
        ),
    )
    return dashboard.player_trend(adp, projections, tables.players, player, skewed_keys)


def player_directory(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the selectable players: the first draft-list row for each roster id."""
    if warehouse:
        return _open_stored_dashboard(spark, data_dir, warehouse).player_directory()
    tables = Tables(spark, data_dir)
    return dashboard.player_directory(
        with_list_order(cast_adp(tables.adp_raw)), tables.players
    )


def lookup_player_ids(
    spark: SparkSession,
    data_dir: str,
    players: Collection[str] | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Look up the roster ids of every selectable name, or only of ``players`` if given."""
    return dashboard.lookup_player_ids(
        player_directory(spark, data_dir, warehouse), players
    )


def _open_stored_dashboard(
    spark: SparkSession, data_dir: str, warehouse: str
) -> StoredDashboard:
    return StoredDashboard(Warehouse(spark, warehouse), Tables(spark, data_dir).players)
