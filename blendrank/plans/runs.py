"""Assign each saved page to a collection run, given a ledger of the runs already stored."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    dense_rank,
    expr,
    isnotnull,
    isnull,
    lit,
    unix_date,
    when,
    xxhash64,
)

from blendrank.operators.joins import join_on
from blendrank.plans.captures import MAX_GAP_HOURS, capture_hour
from blendrank.schemas import RUN_LEDGER
from blendrank.sources.scratch import materialize_iteration_state

# Ledger columns that describe the page rather than its run.
PAGE_COLUMNS = ("capture_id", "source", "date", "captured_at")

# Pages are assigned by segment: either a whole stored run or one hour of new pages.
_SEGMENT_KEY = ("date", "run_id", "run_no", "is_numbered", "hour")


def resolve_run_id(stored_id: Column | str = "run_id") -> Column:
    """Return a stored row's run id, falling back to its date as days since the epoch."""
    return coalesce(stored_id, unix_date("date").cast("long"))


def assign_daily_runs(pages: DataFrame) -> DataFrame:
    """Build ledger entries for pages loaded in daily batches. :func:`assign_pages_to_runs` fills in the time spans."""
    run_columns = {
        "run_id": resolve_run_id(lit(None)),
        "run_no": lit(1),
        "is_numbered": lit(False),
    }
    return pages.select(*PAGE_COLUMNS).withColumns(run_columns)


def assign_pages_to_runs(
    ledger: DataFrame, new_pages: DataFrame, repair: bool, run_no: int | None = None
) -> DataFrame:
    """Return the ledger with ``new_pages`` added, which must not already be in it. Rejected pages have a ``reason``.

    A gap of more than two hours between pages starts a new run. New pages can therefore form a run at any point in
    their day, and with ``repair`` they can also extend a stored run or merge several. A stored run is never split.
    If ``run_no`` is given, all new pages are assigned to that run of their date, regardless of capture time.

    A ``run_id`` is a hash of the run's captures, so it changes exactly when the run gains a page. Explicitly numbered
    runs keep their number, and the others take the unused numbers in chronological order.
    """
    segment_columns = {
        "run_no": lit(run_no).cast("int"),
        "is_numbered": lit(run_no is not None),
        "hour": capture_hour(),
    }
    pages = ledger.unionByName(
        new_pages.select(*PAGE_COLUMNS).withColumns(segment_columns),
        allowMissingColumns=True,
    )
    segments = pages.groupBy(*_SEGMENT_KEY).agg(
        F.min("captured_at").alias("first"),
        F.max("captured_at").alias("last"),
        bit_xor(xxhash64("date", "capture_id")).alias("digest"),
    )
    # Every window below is partitioned within a date, and each date has few segments.
    segments = segments.repartition("date")
    grouped = (
        _sessionize(segments)
        if run_no is None
        else segments.withColumn("group", col("run_no"))
    )
    assignments = materialize_iteration_state(
        _assign_run_numbers(_assign_run_ids(grouped, repair))
    )
    assigned_pages = join_on(pages, broadcast(assignments), _SEGMENT_KEY).select(
        *PAGE_COLUMNS, "outcome.*"
    )
    return assigned_pages.select(*RUN_LEDGER.names, "reason")


def run_spans(ledger: DataFrame) -> DataFrame:
    """Return one row per run, with its ``first`` and ``last`` capture times and ``n_captures``."""
    return ledger.groupBy("date", "run_no", "run_id", "first", "last").agg(
        count("*").alias("n_captures")
    )


def _sessionize(segments: DataFrame) -> DataFrame:
    """Add a session id, ``group``, that increments after each long gap. It is null without a capture time."""
    time_window = Window.partitionBy("date").orderBy("first", "last")
    previous_end = F.max("last").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = segments.withColumn(
        "after_pause",
        col("first") > previous_end + expr(f"INTERVAL {MAX_GAP_HOURS} HOURS"),
    )
    return flagged.withColumn(
        "group", when(isnotnull("first"), count_if("after_pause").over(time_window))
    )


def _assign_run_ids(segments: DataFrame, repair: bool) -> DataFrame:
    """Add each segment's ``new_id``. Rejected new segments get a null id and a ``reason``."""
    group_window = Window.partitionBy("date", "group")
    n_stored = count("run_id").over(group_window)
    rejection_reason = (
        when(isnull("group"), "no capture time and no run number")
        .when((n_stored > 0) & lit(not repair), "late page of a stored run")
        .when(
            (n_stored > 1) & F.max("is_numbered").over(group_window),
            "fits several runs that were numbered apart",
        )
    )
    has_accepted_pages = rejection_reason.isNull() & (
        count("*").over(group_window) > n_stored
    )
    new_id = when(has_accepted_pages, bit_xor("digest").over(group_window)).otherwise(
        col("run_id")
    )
    return segments.withColumns(
        {"new_id": new_id, "reason": when(isnull("run_id"), rejection_reason)}
    )


def _assign_run_numbers(segments: DataFrame) -> DataFrame:
    """Number the runs and return each segment's ``outcome``: a struct of its run columns or rejection reason."""
    run_window = Window.partitionBy("date", "new_id")
    explicit_run_no = F.max(when(col("is_numbered"), col("run_no"))).over(run_window)
    runs = segments.withColumns(
        {
            "first": F.min("first").over(run_window),
            "last": F.max("last").over(run_window),
            "fixed": explicit_run_no,
        }
    )
    unnumbered_window = Window.partitionBy(
        "date", isnull("fixed") & isnotnull("new_id")
    ).orderBy("first", "new_id")
    reserved_numbers = collect_set("fixed").over(Window.partitionBy("date"))
    unused_number_sql = (
        "element_at(array_except(sequence(1, place + size(taken)), taken), place)"
    )
    run_fields_sql = f"new_id AS run_id, coalesce(fixed, {unused_number_sql}) AS run_no, fixed IS NOT NULL AS is_numbered"
    ranked = runs.withColumns(
        {"place": dense_rank().over(unnumbered_window), "taken": reserved_numbers}
    )
    return ranked.selectExpr(
        *_SEGMENT_KEY, f"struct({run_fields_sql}, first, last, reason) AS outcome"
    )
