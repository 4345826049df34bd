"""Data quality checks to run on captured pages before loading them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    bool_or,
    col,
    count,
    countDistinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from blendrank.football import LABELS
from blendrank.layouts import LAYOUTS, ROWS_PER_PAGE
from blendrank.operators.extract import find_fields_by
from blendrank.operators.joins import join_on
from blendrank.plans.captures import PAGE_LABELS, label_value
from blendrank.sources.scratch import materialize

_LISTS = ("adp", "baseline")


def page_validation_report(captures: DataFrame) -> DataFrame:
    """Return each capture's validation status, its card or list row count (``n_found``) and how many are complete."""
    pages = captures.select(
        "capture_id", "source", "date", isnull("html").alias("no_html"), "html"
    )
    is_lines = col("source") == "lines"

    def is_complete(card: Column) -> Column:
        return card["player"].isNotNull() & label_value(card["label"]).isNotNull()

    # Fields from other layouts are null, which greatest() and least() ignore.
    match_counts = [
        array_size(field)
        for field in {**LAYOUTS["adp"].fields, **LAYOUTS["baseline"].fields}
    ]
    n_complete_cards = array_size(F.filter(arrays_zip("player", "label"), is_complete))
    with_counts = find_fields_by(pages, "source", LAYOUTS).withColumns(
        {
            "n_found": greatest(*match_counts),
            "n_complete": when(is_lines, n_complete_cards).otherwise(
                least(*match_counts)
            ),
        }
    )
    n_found = col("n_found")
    n_complete = col("n_complete")
    status = (
        when(col("no_html"), "no_html")
        .when(~col("source").isin(*LAYOUTS), "unknown_source")
        .when(
            is_lines,
            when(n_found == 0, "empty")
            .when(n_found != n_complete, "broken_cards")
            .otherwise("ok"),
        )
        .when(n_complete < ROWS_PER_PAGE, "short")
        .when(n_found != n_complete, "uneven")
        .when(n_found > ROWS_PER_PAGE, "long")
        .otherwise("ok")
    )
    return with_counts.select(
        "capture_id", "source", "date", status.alias("status"), "n_found", "n_complete"
    ).distinct()


def capture_completeness(captures: DataFrame) -> DataFrame:
    """Count saved and missing pages per run date and feed (a sportsbook tab or a list).

    A feed's expected page count is its highest page number across all dates.
    """
    source = col("source")
    page_no = col("page_no")
    feed = when(source == "lines", col("page_key")).when(source.isin(*_LISTS), source)
    is_feed = (source != "lines") | col("page_key").isin(*LABELS.values())
    pages = materialize(
        captures.groupBy("date", when(is_feed, feed).alias("feed"), "page_no").agg(
            countDistinct("capture_id").alias("n_captures"),
            bool_or(isnotnull("html") & (page_no >= 1)).alias("saved"),
        )
    )
    # The first missing page is either page 1 or directly follows a saved page. Add these candidates as unsaved rows,
    # then take the lowest one that is still unsaved after aggregation.
    feeds = explode(lit([*LABELS.values(), *_LISTS])).alias("feed")
    first_pages = (
        pages.select("date").distinct().select("date", feeds, lit(1).alias("page_no"))
    )
    next_pages = pages.filter("saved").select(
        "date", "feed", (page_no.cast("long") + 1).alias("page_no")
    )
    per_feed = (
        pages.unionByName(first_pages.union(next_pages), allowMissingColumns=True)
        .filter(isnotnull("feed"))
        .fillna({"n_captures": 0, "saved": False})
        .groupBy("date", "feed", "page_no")
        .agg(F.sum("n_captures").alias("n_captures"), bool_or("saved").alias("saved"))
        .groupBy("date", "feed")
        .agg(
            F.sum("n_captures").alias("n_captures"),
            count_if("saved").alias("n_pages"),
            F.max(when(col("n_captures") > 0, page_no)).alias("last_page"),
            F.min(when(~col("saved") & (page_no >= 1), page_no)).alias("first_gap"),
        )
    )
    n_missing = greatest(
        F.max("last_page").over(Window.partitionBy("feed")), lit(1)
    ) - col("n_pages")
    first_missing = when(col("n_missing") > 0, col("first_gap").cast("int")).alias(
        "first_missing"
    )
    return per_feed.withColumn("n_missing", n_missing).select(
        "date", "feed", "n_captures", "n_pages", "n_missing", first_missing
    )


def stale_page_captures(captures: DataFrame) -> DataFrame:
    """Find captures whose HTML was first saved under a different page key or number in the same source and run.

    Pages are compared by SHA-256 digest to avoid shuffling the HTML.
    """
    content_key = ["source", "date", "digest"]
    saved = captures.filter(isnotnull("html"))
    digests = materialize(
        saved.select(
            *PAGE_LABELS, "captured_at", unhex(sha2("html", 256)).alias("digest")
        )
    )
    earliest = F.min(struct("captured_at", "capture_id", "page_key", "page_no")).alias(
        "original"
    )
    originals = (
        digests.groupBy(*content_key)
        .agg(earliest, count("*").alias("n_saved"))
        .filter(col("n_saved") > 1)
    )
    is_different_page = (col("page_key") != col("original.page_key")) | (
        col("page_no") != col("original.page_no")
    )
    original_id = col("original.capture_id").alias("original_id")
    stale = join_on(digests, originals, content_key).filter(is_different_page)
    return stale.select(
        "capture_id", "source", "date", "page_key", "page_no", original_id
    ).distinct()
