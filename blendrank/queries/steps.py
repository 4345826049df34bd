"""Individual steps of the ingestion and dashboard pipelines, exposed as standalone queries.

Use these to inspect intermediate results when a value on a board looks wrong. No step silently drops input:
rejected records are quarantined under ``output`` or, with ``strict``, raise an error.
"""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, octet_length, when

from blendrank.football import PLAYER_KEY, LABELS, STATS
from blendrank.functions import text
from blendrank.functions.markup import Layout
from blendrank.jobs.backfill import backfill_adp
from blendrank.layouts import LAYOUTS, ROWS_PER_PAGE
from blendrank.operators import columns, extract, reshape, views
from blendrank.plans import adp, dashboard, lines, projections
from blendrank.plans.captures import PAGE_LABELS, label_value
from blendrank.plans.identity import with_normalized_name
from blendrank.queries.common import (
    latest_projections,
    output_warehouse,
    projections_with_skewed_keys,
)
from blendrank.queries.dashboard import (
    FEATURED_PLAYER,
    adp_board,
    player_directory,
    projections_board,
)
from blendrank.sources.database import SqlDatabase, in_process_database
from blendrank.sources.quarantine import Quarantine
from blendrank.sources.roster import read_roster
from blendrank.sources.scratch import materialize
from blendrank.sources.tables import Tables
from blendrank.sources.warehouse import HISTORY_TABLES

SECOND_LEAGUE = (*PLAYER_KEY, "date", "espn_projections_l2", "vegas_projections_l2")


# Page extraction


def scan_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata and size in bytes of every page capture, including redeliveries."""
    return Tables(spark, data_dir).page_captures.select(
        *PAGE_LABELS, octet_length("html").alias("n_bytes")
    )


def extract_cards(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Extract the player and full label from each sportsbook card. Missing fields are null."""
    quarantine = _quarantine(spark, None, strict) if strict else None
    return extract.extract_cards(
        _pages(spark, data_dir, "lines"), LAYOUTS["lines"], quarantine
    ).distinct()


def label_token(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return each distinct card label, including null, with its count and parsed value."""
    labels_df = (
        extract_cards(spark, data_dir).groupBy("label").agg(count("*").alias("n_cards"))
    )
    parsed_df = labels_df.withColumn("value", label_value("label"))
    if strict:
        _quarantine(spark, None, strict).add(
            "label", parsed_df, when(isnull("value"), "fewer than two words")
        )
    return parsed_df


def extract_rows(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Extract the player key from each row of the ADP and baseline pages. Incomplete pages are quarantined."""
    return _extract_list_fields(
        _pages(spark, data_dir, "adp", "baseline"),
        PLAYER_KEY,
        _quarantine(spark, output, strict),
    )


def extract_titled_cells(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Extract stat cells from the baseline pages by title. Incomplete pages are quarantined."""
    return _extract_list_fields(
        _pages(spark, data_dir, "baseline"), STATS, _quarantine(spark, output, strict)
    )


def _pages(spark: SparkSession, data_dir: str, *sources: str) -> DataFrame:
    return (
        Tables(spark, data_dir)
        .page_captures.filter(col("source").isin(*sources))
        .select("capture_id", "html")
    )


def _quarantine(spark: SparkSession, output: str | None, strict: bool) -> Quarantine:
    return output_warehouse(spark, output).quarantine(strict=strict)


def _extract_list_fields(
    pages: DataFrame, fields: Sequence[str], quarantine: Quarantine
) -> DataFrame:
    layout = Layout({field: LAYOUTS["baseline"].fields[field] for field in fields})
    with quarantine:
        return extract.extract_rows(pages, layout, ROWS_PER_PAGE, quarantine)


def head_per_page(
    spark: SparkSession, data_dir: str, pages: int = 3, rows_per_page: int = 50
) -> DataFrame:
    """Return the raw rows from the first pages of each date's ADP list."""
    head_df = views.head_per_page(Tables(spark, data_dir).adp_raw, pages, rows_per_page)
    return head_df.drop("captured_at", "loaded_at")


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the player keys and dates of all ADP and baseline rows, tagged with their source table."""
    tables = Tables(spark, data_dir).by_name("adp_raw", "baseline_raw")
    batches = [
        columns.add_constant_columns(df.select(*PLAYER_KEY, "date"), table_name=name)
        for name, df in tables.items()
    ]
    return reshape.union_batches(*batches)


# Casting, blending and scoring


def cast_strict(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Cast baseline stats to double. Rows with malformed numbers raise if ``strict`` and are otherwise quarantined."""
    baseline_df = _load_raw_baseline(spark, data_dir)
    if not strict:
        with _quarantine(spark, output, strict) as quarantine:
            baseline_df = projections.filter_valid_baseline(baseline_df, quarantine)
    return columns.cast_columns(baseline_df, dict.fromkeys(STATS, "double"))


def cast_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast baseline stats to double, converting non-numeric values to null."""
    return columns.cast_columns(
        _load_raw_baseline(spark, data_dir),
        dict.fromkeys(STATS, "double"),
        strict=False,
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all baseline rows with missing or non-numeric stats filled with 0."""
    return columns.fill_missing(cast_lenient(spark, data_dir), STATS)


def key_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline key columns as strings, for joins with systems that only use string keys."""
    keys = ["row_id", *PLAYER_KEY, "date"]
    return columns.cast_columns(
        Tables(spark, data_dir).baseline_raw.select(*keys),
        dict.fromkeys(keys, "string"),
    )


def _load_raw_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).baseline_raw.select(
        "row_id", *PLAYER_KEY, "date", *STATS
    )


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot lines by sportsbook label and lowercase the column names to match the baseline. Nulls are not filled."""
    lines_df = lines.with_line(Tables(spark, data_dir).prop_lines)
    pivot_cols = {label: label for label in LABELS.values()}
    return columns.lowercase_columns(
        reshape.pivot_unique(lines_df, ["player", "date"], "stat", "line", pivot_cols)
    )


def join_lines_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join baseline stats to sportsbook lines on player and date."""
    return projections.join_lines(*_load_blend_inputs(spark, data_dir))


def blend_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each blended stat with the line and baseline value it was selected from."""
    return projections.blend_stats(join_lines_baseline(spark, data_dir))


def drop_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blended stats without their source columns."""
    return projections.blends(*_load_blend_inputs(spark, data_dir))


def linear_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fantasy points in both leagues for each valid baseline row."""
    return projections.with_scores(
        projections.cast_baseline(_load_raw_baseline(spark, data_dir)), "espn"
    ).drop(*STATS)


def join_baseline_blended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each baseline row, identified by ``row_id``, to its matching blended rows."""
    raw_df = _load_raw_baseline(spark, data_dir)
    typed_df = projections.cast_baseline(raw_df)
    skewed_keys = projections.find_skewed_players(raw_df)
    return projections.pair_with_blends(
        typed_df, drop_source_columns(spark, data_dir), skewed_keys
    )


def _load_blend_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    typed_df = projections.cast_baseline(_load_raw_baseline(spark, data_dir)).drop(
        "row_id"
    )
    return typed_df, lines.pivot_lines(Tables(spark, data_dir).prop_lines)


# ADP ranking


def position_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ADP rows within each date and position."""
    return adp.with_adp_ranks(_load_typed_adp(spark, data_dir), ["position_rank"])


def overall_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ADP rows within each date."""
    return adp.with_adp_ranks(_load_typed_adp(spark, data_dir), ["overall_rank"])


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number ADP rows in list order within each date."""
    return adp.with_index(_load_typed_adp(spark, data_dir))


def _load_typed_adp(spark: SparkSession, data_dir: str) -> DataFrame:
    return adp.cast_adp(Tables(spark, data_dir).adp_raw)


# Storing and loading


def append_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the latest projections to a history table, as a daily run does, and return the full table."""
    history = output_warehouse(spark, output).projections
    history.append(latest_projections(Tables(spark, data_dir)))
    return history.read()


def scan_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the ADP history table and read back all of its snapshots."""
    warehouse = output_warehouse(spark, output)
    backfill_adp(Tables(spark, data_dir).adp_raw, warehouse)
    return warehouse.adp.read()


def round_trip_jdbc(
    spark: SparkSession, data_dir: str, database: SqlDatabase | None = None
) -> DataFrame:
    """Write the ADP history to a SQL database over JDBC and read it back.

    ``database`` defaults to an in-process database, which is only reachable from a local session.
    """
    table, schema = HISTORY_TABLES["adp"]
    with nullcontext(database) if database else in_process_database(spark) as target:
        target.append(adp.build_adp(Tables(spark, data_dir).adp_raw), table)
        return materialize(target.read(spark, table, schema))


def scan_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the roster columns used in joins."""
    return read_roster(spark, Tables(spark, data_dir).path("players"))


def add_snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the latest run date to the roster, which has no snapshot date of its own."""
    run_date = lit(views.latest_date(Tables(spark, data_dir).adp_raw)).cast("date")
    return columns.add_constant_columns(scan_players(spark, data_dir), date=run_date)


# Dashboard steps


def max_snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot date of each raw table."""
    tables = Tables(spark, data_dir).by_name("prop_lines", "baseline_raw", "adp_raw")
    max_date = F.max("date").alias("latest_date")
    return reshape.union_batches(
        *(
            df.agg(lit(name).alias("table_name"), max_date)
            for name, df in tables.items()
        )
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sportsbook cards from the latest run."""
    return views.latest_snapshot(Tables(spark, data_dir).prop_lines).drop(
        "captured_at", "loaded_at"
    )


def select_columns(
    spark: SparkSession, data_dir: str, chosen: Sequence[str] = SECOND_LEAGUE
) -> DataFrame:
    """Select columns from the full projections history, defaulting to the second league's scores."""
    tables = Tables(spark, data_dir)
    return columns.select_columns(
        projections.build_projections(tables.prop_lines, tables.baseline_raw), chosen
    )


def normalize_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player name in the ADP list with its normalized join key."""
    names_df = (
        Tables(spark, data_dir)
        .adp_raw.groupBy("player")
        .agg(count("*").alias("n_rows"))
    )
    return names_df.withColumn("joined_as", text.normalize_name("player"))


def normalize_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team code in the ADP list with its normalized key for the roster join."""
    teams_df = (
        Tables(spark, data_dir).adp_raw.groupBy("team").agg(count("*").alias("n_rows"))
    )
    return teams_df.withColumn("joined_as", text.normalize_team("team"))


def join_adp_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ADP row to the player's projections for the same date."""
    tables = Tables(spark, data_dir)
    history_df, skewed_keys = projections_with_skewed_keys(
        tables.prop_lines, tables.baseline_raw
    )
    return dashboard.join_projections(
        _load_typed_adp(spark, data_dir), history_df, skewed_keys
    )


def join_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ADP row to its matching roster ids."""
    adp_df = with_normalized_name(_load_typed_adp(spark, data_dir))
    return dashboard.join_roster(adp_df, Tables(spark, data_dir).players)


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first summary row for each roster id, with all columns."""
    tables = Tables(spark, data_dir)
    unpaired_df = projections.unpaired_projections(
        tables.prop_lines, tables.baseline_raw
    )
    return dashboard.first_summary_rows(
        adp.build_adp(tables.adp_raw), unpaired_df, tables.players
    )


def lookup_player_id(
    spark: SparkSession, data_dir: str, player: str = FEATURED_PLAYER
) -> DataFrame:
    """Look up a name in the player directory and return one row per matching roster id."""
    return views.filter_entity(
        player_directory(spark, data_dir), "player", player, ["player", "gsis_id"]
    )


def filter_player(
    spark: SparkSession, data_dir: str, player: str = FEATURED_PLAYER
) -> DataFrame:
    """Return one player's ranked ADP rows, before any fan-out from the summary joins."""
    ranked_df = with_normalized_name(
        adp.with_adp_ranks(_load_typed_adp(spark, data_dir))
    )
    return views.filter_entity(ranked_df, "player", player, dashboard.TREND_COLUMNS)


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's ADP time series with its points numbered in plot order."""
    series_df = adp.with_list_order(_load_typed_adp(spark, data_dir)).select(
        "player", "date", "index", "adp"
    )
    return dashboard.with_point_number(series_df).drop("index")


def table_page(
    spark: SparkSession,
    data_dir: str,
    order_by: Sequence[str] = ("adp",),
    page: int = 1,
) -> DataFrame:
    """Return one page of the sorted ADP board."""
    return views.sorted_page(adp_board(spark, data_dir), order_by, page)


def table_search(
    spark: SparkSession, data_dir: str, words: str = "jr. WR"
) -> DataFrame:
    """Return the projections board rows where every search term appears in at least one column."""
    return views.search(projections_board(spark, data_dir), words)
