"""Monitor collection runs in progress. State is a few rows per time window, regardless of data volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    make_dt_interval,
    substring_index,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from blendrank.functions.dates import is_delayed
from blendrank.functions.numbers import is_number
from blendrank.schemas import DATE, INT, LONG, TEXT, schema
from blendrank.sources.versioned import VersionedTable
from blendrank.streaming.runner import start_job

CAPTURE_WINDOWS = schema(
    window_start=TEXT, stat=TEXT, n_rows=LONG, n_bad=LONG, n_late=LONG
)
RUNS = schema(
    date=DATE, run_no=INT, n_rows=LONG, first_page=INT, last_page=INT, duration_s=LONG
)


def get_capture_windows_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/capture_windows", CAPTURE_WINDOWS)


def get_runs_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/collection_runs", RUNS)


def start_capture_monitor(
    lines: DataFrame, output: str, interval: str | None = None, window_minutes: int = 10
) -> StreamingQuery:
    """Count total, invalid and late-arriving lines per stat and tumbling window of capture time."""
    table = get_capture_windows_table(lines.sparkSession, output)
    counts_df = lines.groupBy(
        window("captured_at", f"{window_minutes} minutes"), "stat"
    ).agg(
        count("*").alias("n_rows"),
        count_if(~is_number("value").eqNullSafe(True)).alias("n_bad"),
        count_if(is_delayed()).alias("n_late"),
    )
    # Unlike date_format, the cast avoids a conversion through the session time zone.
    labelled_df = counts_df.withColumn(
        "window_start", substring_index(col("window.start").cast("string"), ":", 2)
    )

    def handle_batch(all_windows_df: DataFrame, _batch_id: int) -> None:
        table.publish(all_windows_df)

    return start_job(
        labelled_df, handle_batch, output, "capture_monitor", interval, "complete"
    )


def start_run_sessions(
    adp_raw: DataFrame, output: str, interval: str | None = None, gap_minutes: int = 30
) -> StreamingQuery:
    """Sessionize each date's ADP rows into collection runs, splitting on capture gaps longer than ``gap_minutes``.

    A session window would send a whole date to one task, so rows are pre-aggregated into tumbling windows of the gap
    length instead. No window can contain two runs, so each run is a sequence of windows. A late row that bridges the
    gap between two runs merges them.
    """
    table = get_runs_table(adp_raw.sparkSession, output)
    windows_df = adp_raw.groupBy(
        "date", window("captured_at", f"{gap_minutes} minutes")
    ).agg(
        count("*").alias("n_rows"),
        F.min("page_no").alias("first_page"),
        F.max("page_no").alias("last_page"),
        F.min("captured_at").alias("began"),
        F.max("captured_at").alias("ended"),
    )

    def handle_batch(all_windows_df: DataFrame, _batch_id: int) -> None:
        table.publish(_sessionize_slots(all_windows_df, gap_minutes))

    return start_job(
        windows_df, handle_batch, output, "run_sessions", interval, "complete"
    )


def _sessionize_slots(windows_df: DataFrame, gap_minutes: int) -> DataFrame:
    window_spec = Window.partitionBy("date").orderBy("began")
    exceeds_gap = col("began") - lag("ended").over(window_spec) > make_dt_interval(
        mins=lit(gap_minutes)
    )
    return (
        windows_df.withColumn("after_pause", exceeds_gap)
        .withColumn(
            "run_no", (count_if("after_pause").over(window_spec) + 1).cast("int")
        )
        .groupBy("date", "run_no")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_page").alias("first_page"),
            F.max("last_page").alias("last_page"),
            (F.max("ended") - F.min("began")).cast("long").alias("duration_s"),
        )
    )
