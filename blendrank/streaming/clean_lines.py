"""Stream sportsbook prop lines into a typed table with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when
from pyspark.sql.streaming import StreamingQuery

from blendrank.concurrency import run_concurrently
from blendrank.jobs.compaction import compact
from blendrank.operators.views import snapshot_dates
from blendrank.plans.lines import with_line
from blendrank.schemas import DATE, DOUBLE, LONG, TEXT, schema
from blendrank.sources.history import History
from blendrank.sources.quarantine import filter_valid_rows
from blendrank.sources.warehouse import Warehouse
from blendrank.streaming.runner import start_job

CLEAN_LINES = schema(line_id=LONG, player=TEXT, stat=TEXT, line=DOUBLE, date=DATE)


def get_clean_lines_table(spark: SparkSession, output: str) -> History:
    return History(spark, f"{output}/clean_lines", CLEAN_LINES)


def start_clean_lines(
    lines: DataFrame, output: str, interval: str | None = None, max_pieces: int = 32
) -> StreamingQuery:
    """Append lines with a numeric value to :func:`get_clean_lines_table` and quarantine the rest.

    Duplicates share a date, so lines are deduplicated only against stored rows for the batch's dates. This catches
    duplicates and replayed batches however late they arrive, without keeping every ID in state. Dates with more than
    ``max_pieces`` directories are compacted in both the table and the quarantine, which bounds the reads per batch.
    """
    spark = lines.sparkSession
    table = get_clean_lines_table(spark, output)
    quarantine = Warehouse(spark, output).quarantine("clean_lines")
    reason = when(isnull("value"), "no value").when(
        isnull("line"), "value is not a number"
    )

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        dates = snapshot_dates(batch_df)
        valid_df = (
            filter_valid_rows(with_line(batch_df), "row", reason, quarantine)
            .select(*CLEAN_LINES.names)
            .distinct()
        )
        new_lines_df = valid_df.join(table.read(dates), "line_id", "anti")
        run_concurrently(
            spark,
            lambda: quarantine.store_new(dates),
            lambda: table.append(new_lines_df),
        )
        for snapshot_table in (table, quarantine.by_date(spark)):
            compact(
                snapshot_table, among=dates, max_pieces=max_pieces, spare_previous=True
            )

    return start_job(lines, handle_batch, output, "clean_lines", interval)
