"""Generate alerts for large line moves and recompute them when late data arrives."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from blendrank.jobs.compaction import compact
from blendrank.operators.columns import add_constant_columns
from blendrank.operators.reshape import last_per_key
from blendrank.operators.views import snapshot_dates
from blendrank.plans.lines import (
    CARD_RECENCY_ORDER,
    SERIES_KEY,
    daily_lines,
    line_move_alerts,
    merge_daily_lines,
    filter_valid_lines,
)
from blendrank.schemas import DATE, DOUBLE, LONG, TEXT, TIMESTAMP, extend_schema, schema
from blendrank.sources.history import History
from blendrank.sources.versioned import VersionedTable
from blendrank.streaming.runner import start_job

DAILY_LINES = schema(
    player=TEXT, stat=TEXT, date=DATE, captured_at=TIMESTAMP, line_id=LONG, line=DOUBLE
)
ALERTS = schema(
    player=TEXT,
    stat=TEXT,
    date=DATE,
    line=DOUBLE,
    previous_date=DATE,
    previous_line=DOUBLE,
)

# Lines that arrive later than this are still processed, but trigger a full scan of the history.
_EXPECTED_LATENESS = dt.timedelta(days=7)


def get_alerts_table(spark: SparkSession, output: str) -> History:
    return History(spark, f"{output}/line_move_alerts", ALERTS)


def start_line_alerts(
    lines: DataFrame,
    output: str,
    interval: str | None = None,
    min_move: float = 0.1,
    max_pieces: int = 32,
) -> StreamingQuery:
    """Start a query that maintains :func:`get_alerts_table`.

    A line can affect alerts on or after its date, so each micro-batch recomputes alerts from its earliest date
    onward. It reads the last few days, plus a summary table with each series' latest line before that. Only the
    latest line per series and day is used, so replaying a batch is idempotent. Dates with more than ``max_pieces``
    directories are compacted.
    """
    spark = lines.sparkSession
    daily_table = History(spark, f"{output}/daily_lines", DAILY_LINES)
    summary_table = VersionedTable(
        spark, f"{output}/earlier_lines", extend_schema(DAILY_LINES, horizon=DATE)
    )
    alerts_table = get_alerts_table(spark, output)

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_dates = snapshot_dates(batch_df)
        if not batch_dates:
            return
        daily_table.append(daily_lines(batch_df), arranged=True)
        compact(daily_table, among=batch_dates, max_pieces=max_pieces)
        dates = daily_table.dates()
        cutoff = min(batch_dates[0], dates[-1] - _EXPECTED_LATENESS)
        recent_df = daily_table.read([date for date in dates if date >= cutoff])
        daily_df = merge_daily_lines(
            recent_df.unionByName(
                _get_latest_lines_before(cutoff, daily_table, summary_table)
            )
        )
        alerts_table.replace(
            line_move_alerts(daily_df, min_move),
            [date for date in dates if date >= batch_dates[0]],
        )

    valid_df = (
        filter_valid_lines(lines).filter(col("line") > 0).select(*DAILY_LINES.names)
    )
    return start_job(valid_df, handle_batch, output, "line_alerts", interval)


def _get_latest_lines_before(
    cutoff: dt.date, daily_table: History, summary_table: VersionedTable
) -> DataFrame:
    """Update ``summary_table`` to hold each series' latest line before ``cutoff`` and return its rows.

    The update is incremental if the cutoff moves forward, and a full rebuild if it moves backward.
    """
    summary_df = summary_table.read()
    previous_cutoff = row.horizon if (row := summary_df.first()) else dt.date.min
    start_date = previous_cutoff if previous_cutoff <= cutoff else dt.date.min
    missing_dates = [
        date for date in daily_table.dates() if start_date <= date < cutoff
    ]
    if missing_dates or previous_cutoff > cutoff:
        prior_df = (
            summary_df.filter(col("horizon") <= cutoff)
            .drop("horizon")
            .unionByName(daily_table.read(missing_dates))
        )
        summary_table.publish(
            add_constant_columns(
                last_per_key(prior_df, SERIES_KEY, CARD_RECENCY_ORDER), horizon=cutoff
            )
        )
    return summary_table.read().drop("horizon")
