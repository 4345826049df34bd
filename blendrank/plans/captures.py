"""Parse captured pages from the three sources into cards and list rows, leaving values as strings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lag,
    lit,
    size,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from blendrank.football import DATE_KEY
from blendrank.functions.text import nth_token
from blendrank.layouts import LAYOUTS, ROWS_PER_PAGE
from blendrank.operators.columns import select_columns
from blendrank.operators.extract import (
    align_fields,
    explode_fields,
    find_fields_by,
    missing_field,
)
from blendrank.schemas import PAGE_CAPTURES, TEXT, TIMESTAMP, extend_schema
from blendrank.sources.quarantine import Quarantine, filter_valid_rows

PAGE_LABELS = ("capture_id", "source", "page_key", "page_no", "date")

# A longer gap between consecutive captures starts a new collection run.
MAX_GAP_HOURS = 2

# Output schema of parse_every_capture.
PARSED_PAGES_SCHEMA = extend_schema(
    StructType([PAGE_CAPTURES[name] for name in (*PAGE_LABELS, "captured_at")]),
    **{
        field: ArrayType(TEXT) for layout in LAYOUTS.values() for field in layout.fields
    },
)


def parse_captures(
    captures: DataFrame, sources: Sequence[str] = tuple(LAYOUTS)
) -> DataFrame:
    """Return one row per capture from ``sources``, replacing the HTML with the extracted fields.

    Deduplication runs after parsing: the fields are much smaller than the HTML, so far less data is shuffled.
    Callers that use the result more than once should materialize it.
    """
    pages = captures.filter(col("source").isin(*sources)).select(*PAGE_LABELS, "html")
    return find_fields_by(
        pages, "source", {source: LAYOUTS[source] for source in sources}
    ).distinct()


def parse_every_capture(captures: DataFrame) -> DataFrame:
    """Like :func:`parse_captures`, but include ``captured_at`` (null if absent) and keep unknown sources unparsed."""
    captured_at = (
        col("captured_at")
        if "captured_at" in captures.columns
        else lit(None).cast(TIMESTAMP)
    )
    pages = captures.select(*PAGE_LABELS, captured_at.alias("captured_at"), "html")
    return find_fields_by(pages, "source", LAYOUTS).distinct()


def capture_hour() -> Column:
    """Return whole hours from the start of a page's date to its capture. An hourly bucket never spans two runs."""
    return expr("timestampdiff(HOUR, CAST(`date` AS TIMESTAMP_NTZ), captured_at)")


def collection_runs(
    captures: DataFrame, max_gap_hours: int = MAX_GAP_HOURS
) -> DataFrame:
    """Sessionize captures into runs per ``date``, with a 1-based ``run_no`` and ``first`` and ``last`` timestamps.

    A gap longer than ``max_gap_hours`` starts a new run. Captures are pre-aggregated to one row per hour.
    """
    hour = capture_hour()
    time_bounds = F.min("first").alias("first"), F.max("last").alias("last")
    times = captures.select(
        "date",
        hour.alias("hour"),
        *(col("captured_at").alias(name) for name in ("first", "last")),
    )
    date_window = Window.partitionBy("date").orderBy("hour")
    is_new_run = col("first") > lag("last").over(date_window) + expr(
        f"INTERVAL {max_gap_hours} HOURS"
    )
    hourly = (
        times.groupBy("date", "hour")
        .agg(*time_bounds)
        .withColumn("after_pause", is_new_run)
    )
    run_no = (count_if("after_pause").over(date_window) + 1).cast("int")
    return (
        hourly.withColumn("run_no", run_no).groupBy("date", "run_no").agg(*time_bounds)
    )


def label_value(label: Column | str) -> Column:
    """Extract the value from a card's label, e.g. ``850.5`` from ``Over 850.5``."""
    return nth_token(label, 2)


def line_cards(
    parsed: DataFrame,
    quarantine: Quarantine | None = None,
    by: Sequence[str] = DATE_KEY,
) -> DataFrame:
    """Return one row per sportsbook card with its page's stat. Malformed cards are rejected, leaving ``card_no`` gaps."""
    fields = list(LAYOUTS["lines"].fields)
    pages = parsed.filter(col("source") == "lines").select(
        "capture_id", "page_key", *by, *fields
    )
    page_error = when(isnull("player"), "no html").when(size("player") == 0, "no cards")
    cards = explode_fields(
        filter_valid_rows(pages, "page", page_error, quarantine), fields, "card_no"
    )
    card_error = coalesce(
        missing_field(fields), when(isnull("value"), "label has fewer than two words")
    )
    valid_cards = filter_valid_rows(
        cards.withColumn("value", label_value("label")), "card", card_error, quarantine
    )
    return valid_cards.selectExpr(
        "capture_id", "card_no", "player", "page_key AS stat", "value", *by
    )


def extract_list_rows(
    parsed: DataFrame,
    source: str,
    quarantine: Quarantine | None = None,
    by: Sequence[str] = DATE_KEY,
) -> DataFrame:
    """Extract the rows of the ``adp`` or ``baseline`` list. Incomplete or missing pages are rejected entirely."""
    fields = list(LAYOUTS[source].fields)
    pages = select_columns(
        parsed.filter(col("source") == source), ["capture_id", "page_no", *by, *fields]
    )
    list_rows = align_fields(pages, fields, ROWS_PER_PAGE, quarantine)
    return select_columns(list_rows, ["capture_id", "page_no", "row_no", *fields, *by])
