"""The history of average draft positions (ADP; lower is better), with list order and tie-aware ranks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright, struct, when

from blendrank.football import PLAYER_KEY, DATE_KEY
from blendrank.functions.numbers import has_invalid_number, cast_number
from blendrank.operators.columns import select_columns
from blendrank.operators.partitions import estimate_max_group_size
from blendrank.operators.ranking import with_ordinal, with_ranks
from blendrank.operators.views import head_per_page, latest_snapshot
from blendrank.plans.captures import extract_list_rows
from blendrank.schemas import ADP_HISTORY
from blendrank.sources.quarantine import Quarantine, filter_valid_rows

LIST_ORDER = ("page_no", "row_no", "row_id")
RANKS = {"position_rank": ["position"], "overall_rank": []}

# Rows are numbered in blocks of 2 ** 10 pages, about 50,000 rows.
_PAGES_PER_BLOCK_LOG2 = 10


def cast_adp(
    adp_raw: DataFrame,
    quarantine: Quarantine | None = None,
    by: Sequence[str] = DATE_KEY,
) -> DataFrame:
    """Cast ``adp`` to double, keeping nulls and rejecting rows with any other non-numeric value."""
    valid = filter_valid_rows(
        adp_raw,
        "row",
        when(has_invalid_number("adp"), "adp is not a number"),
        quarantine,
    )
    return valid.select(*LIST_ORDER, *PLAYER_KEY, cast_number("adp").alias("adp"), *by)


def with_adp_ranks(
    df: DataFrame,
    ranks: Sequence[str] = tuple(RANKS),
    max_group_rows: int | None = None,
    by: Sequence[str] = DATE_KEY,
) -> DataFrame:
    """Add ranks by ascending ADP within each date. ``max_group_rows`` is an upper bound on rows per date, if known."""
    return with_ranks(
        df,
        "adp",
        {name: RANKS[name] for name in ranks},
        by,
        max_group_rows=max_group_rows,
    )


def with_index(
    df: DataFrame, max_group_rows: int | None = None, by: Sequence[str] = DATE_KEY
) -> DataFrame:
    """Add ``index``, the 0-based row number within each date's list."""
    return with_ordinal(
        df,
        "index",
        by,
        LIST_ORDER,
        shiftright("page_no", _PAGES_PER_BLOCK_LOG2),
        max_group_rows,
    )


def with_list_order(df: DataFrame) -> DataFrame:
    """Add a struct ``index`` that sorts like the numeric one, avoiding a shuffle for views that only order by it."""
    return df.withColumn("index", struct(*LIST_ORDER)).drop(*LIST_ORDER)


def build_adp(
    adp_raw: DataFrame,
    quarantine: Quarantine | None = None,
    columns: Sequence[str] = tuple(ADP_HISTORY.names),
    by: Sequence[str] = DATE_KEY,
) -> DataFrame:
    """Build the ADP history, one list per ``by`` group. The index and ranks are computed only if in ``columns``."""
    df = cast_adp(adp_raw, quarantine, by)
    ranks = [name for name in RANKS if name in columns]
    max_group_rows = (
        estimate_max_group_size(adp_raw, by) if ranks or "index" in columns else None
    )
    if "index" in columns:
        df = with_index(df, max_group_rows, by)
    if ranks:
        df = with_adp_ranks(df, ranks, max_group_rows, by)
    return select_columns(df, columns)


def latest_list(adp_raw: DataFrame) -> DataFrame:
    """Return the raw rows for the history's latest snapshot, to avoid building the full history."""
    return latest_snapshot(adp_raw, usable=~has_invalid_number("adp"))


def top_of_draft_list(
    adp_raw: DataFrame, pages: int = 3, rows_per_page: int = 50
) -> DataFrame:
    """Take the top of each day's list by source position and rank within that subset."""
    return build_adp(head_per_page(adp_raw, pages, rows_per_page))


def adp_from_pages(
    parsed: DataFrame,
    quarantine: Quarantine | None = None,
    by: Sequence[str] = DATE_KEY,
) -> DataFrame:
    """Build the ADP history from parsed list pages. ``capture_id`` breaks ties for pages captured more than once."""
    df = extract_list_rows(parsed, "adp", quarantine, by).withColumn(
        "row_id", col("capture_id")
    )
    return build_adp(df, quarantine, list(dict.fromkeys([*ADP_HISTORY.names, *by])), by)
