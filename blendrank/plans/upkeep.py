"""Incremental updates to the player summary and directory for new snapshots and roster changes.

Rosters here come from :func:`~blendrank.plans.identity.roster_entries`, and draft-list rows have their names and teams
normalized the same way. A player is identified by name, team and position.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from blendrank.football import PLAYER_KEY
from blendrank.functions.dates import is_in_dates
from blendrank.operators.columns import add_constant_columns
from blendrank.operators.joins import join_on
from blendrank.operators.reshape import first_per_key
from blendrank.operators.views import filter_dates
from blendrank.plans.dashboard import DIRECTORY_COLUMNS, HISTORY_ORDER, first_list_rows
from blendrank.sources.history import Dates
from blendrank.sources.scratch import materialize, materialize_iteration_state

# Maximum number of names to push down to a scan as a predicate for data skipping.
MAX_NAMES_IN_SCAN = 1_000

# Maximum number of player hashes to broadcast in order to filter out other players' rows before any shuffle.
MAX_PLAYERS_IN_FILTER = 1_000_000

# Draft-list columns kept in the directory, in the sort order that determines each id's first row.
LIST_COLUMNS = (*HISTORY_ORDER, *PLAYER_KEY, "adp")


def find_changed_players(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the players whose ids differ between two rosters, including in how often an id occurs."""
    signed_entries = add_constant_columns(
        before.select(*PLAYER_KEY, "gsis_id"), sign=-1
    ).union(add_constant_columns(after.select(*PLAYER_KEY, "gsis_id"), sign=1))
    count_deltas = signed_entries.groupBy(*PLAYER_KEY, "gsis_id").agg(
        F.sum("sign").alias("balance")
    )
    return count_deltas.filter("balance != 0").select(*PLAYER_KEY).distinct()


def build_roster_updates(roster: DataFrame, players: DataFrame) -> DataFrame:
    """Return the roster entries for ``players``, with exactly one per player flagged ``is_lead``.

    A player with no entries gets a tombstone flagged ``is_gone``. Its id is null, so list rows join it as if unmatched.
    """
    matched_entries = join_on(roster, players, PLAYER_KEY, "semi")
    entries = materialize(
        matched_entries.withColumn("entry_no", monotonically_increasing_id())
    )
    lead_entries = entries.groupBy(*PLAYER_KEY).agg(F.min("entry_no").alias("lead_no"))
    flagged = entries.join(
        lead_entries.select("lead_no"), expr("entry_no = lead_no"), "left"
    )
    active_entries = add_constant_columns(
        flagged.select(*roster.columns, isnotnull("lead_no").alias("is_lead")),
        is_gone=False,
    )
    tombstones = add_constant_columns(
        join_on(players, lead_entries, PLAYER_KEY, "anti"), is_lead=True, is_gone=True
    )
    return active_entries.unionByName(tombstones, allowMissingColumns=True)


def filter_by_players(rows: DataFrame, players: DataFrame) -> DataFrame:
    """Filter ``rows`` to the given distinct players. With few names, pushdown skips most data in name-sorted files."""
    names = [
        row.player
        for row in players.select("player").distinct().take(MAX_NAMES_IN_SCAN + 1)
    ]
    if len(names) <= MAX_NAMES_IN_SCAN:
        matches_name = col("player").isin([name for name in names if name is not None])
        rows = rows.filter(
            matches_name | isnull("player") if None in names else matches_name
        )
    elif players.count() <= MAX_PLAYERS_IN_FILTER:
        hashes = broadcast(players.select(xxhash64(*PLAYER_KEY).alias("wanted")))
        rows = rows.join(hashes, xxhash64(*PLAYER_KEY) == col("wanted"), "semi")
    return join_on(rows, players, PLAYER_KEY, "semi")


def update_directory(
    directory: DataFrame,
    listed: DataFrame,
    roster: DataFrame,
    rebuilt_dates: Dates,
    changed_players: DataFrame,
) -> DataFrame:
    """Update ``directory`` to match ``listed`` and ``roster``, given the ``rebuilt_dates`` and ``changed_players``.

    Directory rows for these dates and players are invalidated, and their current rows are ranked against the rest.
    Other rows only matter if an id ends up with a later row than before, or none; its players are then looked up.
    """
    is_rebuilt = is_in_dates(rebuilt_dates)
    changed_rows = listed.filter(is_rebuilt).union(
        filter_by_players(listed.filter(~is_rebuilt), changed_players)
    )
    flagged = join_on(
        directory,
        add_constant_columns(changed_players, is_revised=True),
        PLAYER_KEY,
        "left",
    )
    existing_rows = flagged.select(
        "gsis_id",
        *LIST_COLUMNS,
        (is_rebuilt | isnotnull("is_revised")).alias("is_void"),
    )
    candidates = existing_rows.unionByName(
        add_constant_columns(first_list_rows(changed_rows, roster), is_void=False)
    ).withColumn("row", struct(*LIST_COLUMNS))
    agg_exprs = (
        "min(row) FILTER (WHERE NOT is_void) AS best",
        "min(row) FILTER (WHERE is_void) AS lost",
    )
    first_rows = materialize(candidates.groupBy("gsis_id").agg(*map(expr, agg_exprs)))
    first_valid_rows = first_rows.filter("best IS NOT NULL").select("gsis_id", "best.*")

    is_resolved = expr("best <= lost") | (expr("best.date = lost.date") & is_rebuilt)
    unresolved = first_rows.withColumn("date", col("lost.date")).filter(
        isnotnull("lost") & ~is_resolved.eqNullSafe(True)
    )
    if unresolved.isEmpty():
        return first_valid_rows
    recomputed_rows = first_list_rows(
        _first_row_candidates(listed, roster, unresolved), roster
    )
    return first_per_key(
        first_valid_rows.unionByName(recomputed_rows), ["gsis_id"], LIST_COLUMNS
    )


def _first_row_candidates(
    listed: DataFrame, roster: DataFrame, unresolved: DataFrame
) -> DataFrame:
    """Return list rows that include each unresolved ``gsis_id``'s first row, given its invalidated row's ``date``."""
    affected_players = (
        join_on(roster, unresolved.select("gsis_id"), ["gsis_id"], "semi")
        .select(*PLAYER_KEY)
        .distinct()
    )
    candidates = filter_by_players(
        listed, materialize_iteration_state(affected_players)
    )
    if null_id_row := unresolved.filter("gsis_id IS NULL").first():
        # Players missing from the roster share the null id. Another of them is almost always listed on the same date.
        unmatched = join_on(
            listed, roster.select(*PLAYER_KEY).distinct(), PLAYER_KEY, "anti"
        )
        same_date_rows = filter_dates(unmatched, [null_id_row.date])
        candidates = candidates.union(
            unmatched if same_date_rows.isEmpty() else same_date_rows
        )
    return candidates


def directory_changes(
    before: DataFrame, after: DataFrame, summary: DataFrame
) -> DataFrame:
    """Return the directory ``after`` an update, with each id's ``n_summary`` and ``change``: added, changed or kept."""
    directory_row = struct(*DIRECTORY_COLUMNS)
    # An id has about one row per file, so each task must read many files for partial aggregation to shrink the shuffle.
    ids = summary.select("gsis_id").coalesce(
        summary.sparkSession.sparkContext.defaultParallelism
    )
    row_counts = ids.groupBy("gsis_id").agg(count("*").alias("n_summary"))
    previous = before.select("gsis_id", directory_row.alias("earlier"))
    change_type = (
        when(isnull("earlier"), "added")
        .when(col("earlier") == directory_row, "kept")
        .otherwise("changed")
    )
    joined = join_on(
        join_on(after, row_counts, ["gsis_id"], "left"), previous, ["gsis_id"], "left"
    )
    return joined.select(*DIRECTORY_COLUMNS, "n_summary", change_type.alias("change"))
