"""Check a warehouse for missing or duplicated rows by reconciling each table against its upstream source.

    stored pages -> run ledger -> both histories -> summary -> directory

The load jobs are incremental. This job recomputes everything and compares the results without storing them. Rows are
compared as multisets of 64-bit hashes, so duplicate rows are aggregated into a single count before the shuffle.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, xxhash64

from blendrank.football import PLAYER_KEY
from blendrank.functions.dates import is_in_dates
from blendrank.jobs.dashboard_tables import DashboardTables
from blendrank.jobs.page_store import (
    BUILDERS,
    PageStore,
    feeds_histories,
    collect_snapshots,
)
from blendrank.jobs.runs import RunLedger, with_run_ids
from blendrank.operators.columns import add_constant_columns
from blendrank.operators.joins import left_join_skewed
from blendrank.operators.reshape import union_batches
from blendrank.operators.views import filter_dates
from blendrank.plans.dashboard import (
    DIRECTORY_COLUMNS,
    first_list_rows,
    join_projections,
)
from blendrank.plans.identity import with_roster_team, with_normalized_name
from blendrank.plans.runs import PAGE_COLUMNS, assign_daily_runs, resolve_run_id
from blendrank.plans.upkeep import LIST_COLUMNS
from blendrank.sources.history import Dates
from blendrank.sources.scratch import materialize_iteration_state
from blendrank.sources.warehouse import Warehouse

MISMATCH_CONDITION = "n_missing > 0 OR n_surplus > 0"


def verify(warehouse: Warehouse, dates: Dates | None = None) -> DataFrame:
    """Return expected, missing and surplus row counts per ``table`` and ``date``.

    A modified row counts as both missing and surplus. Rows not built from pages have no source to compare against and
    are skipped, as are summary dates known to be stale. The directory depends on all dates, so it is checked only if
    ``dates`` is omitted.
    """
    return union_batches(
        *_verify_against_pages(warehouse, dates),
        *_verify_against_histories(warehouse, dates)
    )


def compare_tables(table: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return ``n_expected``, ``n_missing`` and ``n_surplus`` per date, comparing on the columns of ``expected``."""
    # xxhash64 ignores nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*expected.columns, *map(isnull, expected.columns)).alias(
        "digest"
    )
    signed_dfs = (
        add_constant_columns(df.select("date", row_hash), sign=sign)
        for df, sign in ((expected, 1), (actual, -1))
    )
    count_exprs = "count_if(sign = 1) AS n_expected", "sum(sign) AS shortfall"
    counts_by_hash = (
        union_batches(*signed_dfs)
        .groupBy("date", "digest")
        .agg(*map(expr, count_exprs))
    )
    counts_by_date = counts_by_hash.groupBy("date").agg(
        F.sum("n_expected").alias("n_expected"),
        expr("sum(greatest(shortfall, 0)) AS n_missing"),
        expr("sum(greatest(-shortfall, 0)) AS n_surplus"),
    )
    return counts_by_date.select(lit(table).alias("table"), "*")


def _verify_against_pages(
    warehouse: Warehouse, dates: Dates | None
) -> Iterator[DataFrame]:
    """Check that each page is in the ledger or quarantined, and that each run matches a rebuild from its pages."""
    store = PageStore(warehouse)
    ledger = RunLedger(warehouse)
    dates = store.dates(dates)
    ledger_dates = ledger.dates(dates)
    entries = ledger.entries(ledger_dates)
    page_key = ["capture_id", "date"]
    quarantined = filter_dates(warehouse.refused(), dates).filter(
        col("run").endswith("_held_back")
    )[page_key]
    yield compare_tables(
        "run_ledger",
        store.read(ledger_dates)[page_key],
        entries[page_key].union(filter_dates(quarantined, ledger_dates)),
    )

    daily_runs = assign_daily_runs(
        store.read(dates - ledger_dates).join(quarantined, page_key, "anti")
    )
    run_captures = materialize_iteration_state(
        union_batches(
            *(runs.select(*PAGE_COLUMNS, "run_id") for runs in (entries, daily_runs))
        )
    )
    default_run_snapshots = collect_snapshots(
        run_captures.filter(col("run_id") == resolve_run_id(lit(None)))
    )
    for name, build in BUILDERS.items():
        history = warehouse.history(name)
        pages = (
            store.read(dates)
            .filter(feeds_histories(name))
            .join(run_captures.select("capture_id", "run_id"), "capture_id")
        )
        is_from_pages = isnotnull("run_id") | is_in_dates(
            [
                date
                for history_name, date in default_run_snapshots
                if history_name == name
            ]
        )
        stored = (
            with_run_ids(history)
            .read(dates)
            .filter(is_from_pages)
            .withColumn("run_id", resolve_run_id())
        )
        yield compare_tables(
            name,
            build(pages, None, by=("date", "run_id")).select(
                *history.schema.names, "run_id"
            ),
            stored,
        )


def _verify_against_histories(
    warehouse: Warehouse, dates: Dates | None
) -> Iterator[DataFrame]:
    """Check that the summary and directory match a full rebuild from the history tables and the stored roster."""
    tables = DashboardTables(warehouse)
    fresh_dates = warehouse.adp.pieces(dates).keys() - tables.stale_dates()
    if not fresh_dates:
        return
    roster = tables.entries().select(*PLAYER_KEY, "gsis_id")
    adp_with_projections = with_roster_team(
        join_projections(
            warehouse.adp.read(fresh_dates), warehouse.projections.read(fresh_dates)
        )
    )
    yield compare_tables(
        "summary",
        left_join_skewed(adp_with_projections, roster, PLAYER_KEY),
        filter_dates(tables.summary(), fresh_dates),
    )
    if dates is None:
        expected_directory = first_list_rows(
            with_normalized_name(warehouse.adp.read()).select(*LIST_COLUMNS), roster
        )
        yield compare_tables(
            "directory",
            expected_directory.select(*DIRECTORY_COLUMNS),
            tables.player_directory(),
        )
