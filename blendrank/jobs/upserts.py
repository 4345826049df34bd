"""Upsert batches into tables that hold one current row per key.

A merge keeps the latest of the stored and incoming rows, so it is idempotent and independent of batch boundaries
and arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from blendrank.operators.reshape import last_per_key
from blendrank.plans.lines import CARD_RECENCY_ORDER, SERIES_KEY, filter_valid_lines
from blendrank.schemas import DATE, DOUBLE, LONG, TEXT, TIMESTAMP, schema
from blendrank.sources.quarantine import Quarantine, filter_valid_rows
from blendrank.sources.scratch import materialize
from blendrank.sources.versioned import VersionedTable

CURRENT_LINES = schema(
    player=TEXT, stat=TEXT, line=DOUBLE, date=DATE, line_id=LONG, captured_at=TIMESTAMP
)
CURRENT_ROSTER = schema(
    gsis_id=TEXT,
    display_name=TEXT,
    team_abbr=TEXT,
    position=TEXT,
    status=TEXT,
    updated_at=TIMESTAMP,
)


def current_lines_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/current_lines", CURRENT_LINES)


def current_roster_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/current_roster", CURRENT_ROSTER)


def merge_lines(batch: DataFrame, table: VersionedTable) -> None:
    """Upsert the latest line for each player and stat. Rows without a player name or line value are ignored."""
    _upsert_lines(filter_valid_lines(batch), table)


def merge_lines_by_week(lines: DataFrame, table: VersionedTable) -> None:
    """Upsert lines in weekly batches by ``loaded_at``, oldest first.

    A single scan finds the latest line per week and key. A week is skipped only if none of its lines is newer than the
    stored line for the same key, so a restart resumes from the table's state and out-of-order lines are not lost.
    """
    valid_lines = filter_valid_lines(lines).selectExpr(
        "trunc(DATE(loaded_at), 'week') AS week", *CURRENT_LINES.names
    )
    recency = struct(*CARD_RECENCY_ORDER)
    stored = table.read().select(*SERIES_KEY, recency.alias("stored_age"))
    candidates = last_per_key(
        valid_lines, ["week", *SERIES_KEY], CARD_RECENCY_ORDER
    ).join(stored, list(SERIES_KEY), "left")
    updates = materialize(
        candidates.filter(
            isnull("stored_age") | (recency > col("stored_age"))
        ).sortWithinPartitions("week")
    )
    for (week,) in sorted(updates.select("week").distinct().collect()):
        _upsert_lines(updates.filter(col("week") == week), table)


def _upsert_lines(lines: DataFrame, table: VersionedTable) -> None:
    table.publish(
        last_per_key(
            table.read().union(lines.select(*CURRENT_LINES.names)),
            SERIES_KEY,
            CARD_RECENCY_ORDER,
        )
    )


def merge_roster(
    batch: DataFrame, table: VersionedTable, quarantine: Quarantine | None = None
) -> None:
    """Upsert the latest entry per id. Ids absent from the batch are retained; entries without an id are rejected."""
    valid_entries = filter_valid_rows(
        batch, "row", when(isnull("gsis_id"), "no gsis_id"), quarantine
    )
    entries = table.read().union(valid_entries.select(*table.schema.names))
    table.publish(
        last_per_key(
            entries,
            ["gsis_id"],
            ["updated_at", "display_name", "team_abbr", "position", "status"],
        )
    )
