"""Pivot sportsbook lines into the wide table used for blending, and track daily line movement.

All windows run over deduplicated daily lines, so each holds at most one row per date regardless of duplicate cards.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    max_by,
    min_by,
    sequence,
    when,
)

from blendrank.football import LABELS, STATS, DATE_KEY
from blendrank.functions.numbers import (
    is_number,
    cast_number,
    parse_number,
    round_for_comparison,
)
from blendrank.operators.columns import fill_missing
from blendrank.operators.joins import merge_join
from blendrank.operators.reshape import last_per_key, pivot_unique
from blendrank.sources.quarantine import Quarantine

SERIES_KEY = ("player", "stat")
CARD_RECENCY_ORDER = ("date", "captured_at", "line_id")


def with_line(lines: DataFrame) -> DataFrame:
    """Add ``line``: the card's value as a double, or null if it is not numeric."""
    return lines.withColumn("line", parse_number("value"))


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Keep cards with a non-null player and a numeric value, adding the parsed value as ``line``."""
    return lines.filter(isnotnull("player") & is_number("value")).withColumn(
        "line", cast_number("value")
    )


def line_cells(
    lines: DataFrame,
    quarantine: Quarantine | None = None,
    strict: bool = False,
    by: Sequence[str] = DATE_KEY,
) -> DataFrame:
    """Pivot to one row per player and date. Each stat column is null unless its cards agree on one numeric value."""
    columns = dict(sorted(LABELS.items()))
    return pivot_unique(
        with_line(lines), ["player", *by], "stat", "line", columns, quarantine, strict
    )


def pivot_lines(
    lines: DataFrame,
    quarantine: Quarantine | None = None,
    strict: bool = False,
    by: Sequence[str] = DATE_KEY,
) -> DataFrame:
    """Return :func:`line_cells` with 0 for missing lines. ``strict`` fails on a conflict instead of rejecting it."""
    return fill_missing(line_cells(lines, quarantine, strict, by), STATS)


def daily_lines(valid_lines: DataFrame) -> DataFrame:
    """Return the latest captured ``line`` per player, stat and date."""
    cards = valid_lines.select(*SERIES_KEY, "date", "captured_at", "line_id", "line")
    return last_per_key(cards, [*SERIES_KEY, "date"], ["captured_at", "line_id"])


def merge_daily_lines(batches: DataFrame) -> DataFrame:
    """Deduplicate the :func:`daily_lines` of several batches, keeping the latest row per player, stat and date.

    A series has at most one row per date and batch, so it fits in one window partition. Downstream windows reuse the
    shuffle and sort.
    """
    next_date = lead("date").over(
        Window.partitionBy(*SERIES_KEY).orderBy(*CARD_RECENCY_ORDER, "line")
    )
    return (
        batches.withColumn("following", next_date)
        .filter("NOT `date` <=> `following`")
        .drop("following")
    )


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("date")


def _posted_daily_lines(lines: DataFrame) -> DataFrame:
    """Return non-zero daily lines, with ``moved`` flagging a change from the previous line (null for the first)."""
    daily = daily_lines(filter_valid_lines(lines).filter(col("line") != 0)).select(
        *SERIES_KEY, "date", "line"
    )
    return daily.withColumn("moved", col("line") != lag("line").over(_series_window()))


def line_movement(lines: DataFrame) -> DataFrame:
    """Summarize the opening, closing, lowest and highest daily line and the move count per player and stat."""
    return (
        _posted_daily_lines(lines)
        .groupBy(*SERIES_KEY)
        .agg(
            min_by("line", "date").alias("opening"),
            max_by("line", "date").alias("closing"),
            F.min("line").alias("low"),
            F.max("line").alias("high"),
            count("*").alias("n_dates"),
            count_if("moved").alias("n_moves"),
            F.max(when(col("moved"), col("date"))).alias("last_move_date"),
        )
    )


def line_validity_periods(lines: DataFrame) -> DataFrame:
    """Collapse consecutive equal daily lines into validity periods (SCD Type 2).

    Days without a line do not end a period. The latest period has a null ``valid_to``.
    """
    periods = (
        _posted_daily_lines(lines)
        .withColumn("period", count_if("moved").over(_series_window()))
        .groupBy(*SERIES_KEY, "period", "line")
        .agg(
            F.min("date").alias("valid_from"),
            F.max("date").alias("last_seen"),
            count("*").alias("n_dates"),
        )
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy(*SERIES_KEY).orderBy("period")
    )
    return periods.select(
        *SERIES_KEY,
        "valid_from",
        valid_to.alias("valid_to"),
        "last_seen",
        "line",
        "n_dates",
    )


def line_move_alerts(daily: DataFrame, min_move: float = 0.1) -> DataFrame:
    """Return daily lines whose relative change from the previous line, of any age, is at least ``min_move``."""
    lag_columns = [
        lag(name).over(_series_window()).alias(f"previous_{name}")
        for name in ("date", "line")
    ]
    move = F.abs(col("line") - col("previous_line"))
    with_previous = daily.select(*SERIES_KEY, "date", "line", *lag_columns)
    return with_previous.filter(
        (move > 0)
        & (round_for_comparison(move * (1 / min_move)) >= col("previous_line"))
    )


def carry_forward_lines(
    wide_lines: DataFrame, baseline: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Return forward-filled values for baseline players' missing lines, looking back at most ``max_age_days``.

    Each posted line is exploded over the days until the next one, which turns the as-of lookup into an equi-join.
    """
    long_lines = wide_lines.filter(isnotnull("player")).unpivot(
        ["player", "date"], list(STATS), "stat", "line"
    )
    posted = long_lines.filter(col("line") != 0)
    last_day = least(
        date_add("date", max_age_days), date_sub(lead("date").over(_series_window()), 1)
    )
    fill_ranges = posted.withColumn("last_day", last_day).filter(
        col("last_day") > col("date")
    )
    forward_filled = fill_ranges.select(
        "player",
        explode(sequence(date_add("date", 1), "last_day")).alias("date"),
        "stat",
        "line",
        col("date").alias("line_date"),
    )
    return merge_join(
        forward_filled,
        baseline.select("player", "date").distinct(),
        ["player", "date"],
        "semi",
    )
