"""Audit name-based joins for unmatched rows and fan-out. Each side is aggregated before the join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    greatest,
    isnotnull,
    lit,
    when,
)

from blendrank.football import PLAYER_DATE_KEY, PLAYER_KEY
from blendrank.functions.dates import date_range
from blendrank.functions.text import normalize_team
from blendrank.operators.columns import add_constant_columns
from blendrank.operators.joins import join_on
from blendrank.operators.reshape import union_batches
from blendrank.operators.views import filter_dates, snapshot_dates
from blendrank.plans.identity import (
    roster_entries,
    with_roster_team,
    with_normalized_name,
)


def unmatched_line_players(lines: DataFrame, baseline: DataFrame) -> DataFrame:
    """Find sportsbook players whose lines the blend drops because that day's baseline has no matching name."""
    baseline_keys = (
        baseline.filter(isnotnull("player")).select("player", "date").distinct()
    )
    unmatched = (
        filter_dates(lines, snapshot_dates(baseline))
        .filter(isnotnull("player"))
        .groupBy("player", "date")
        .agg(countDistinct("line_id").alias("n_lines"))
        .join(baseline_keys.hint("merge"), ["player", "date"], "anti")
        .groupBy("player")
        .agg(
            count("*").alias("n_dates"),
            *date_range(),
            F.sum("n_lines").alias("n_lines")
        )
    )
    baseline_players = add_constant_columns(
        baseline.select("player").distinct(), ever_listed=True
    )
    return unmatched.join(baseline_players, "player", "left").fillna(
        {"ever_listed": False}
    )


def roster_match_audit(adp_raw: DataFrame, roster: DataFrame) -> DataFrame:
    """Report whether each ADP name, team and position matches one roster id, several or none (with the reason)."""
    adp_keys = (
        with_roster_team(with_normalized_name(adp_raw)).select(*PLAYER_KEY).distinct()
    )
    entries = roster_entries(roster)
    roster_counts = entries.groupBy(*PLAYER_KEY).agg(
        count("*").alias("n_entries"), countDistinct("gsis_id").alias("n_ids")
    )
    roster_names = add_constant_columns(
        entries.select("player").distinct(), name_known=True
    )
    joined = join_on(
        join_on(adp_keys, roster_counts, PLAYER_KEY, "left"),
        roster_names,
        ["player"],
        "left",
    )
    status = (
        when(col("n_ids") == 1, "matched")
        .when(col("n_ids") > 1, "ambiguous")
        .when(col("n_entries") > 0, "no_id")
        .when(col("name_known"), "name_only")
        .otherwise("unknown")
    )
    return joined.fillna(0, ["n_entries", "n_ids"]).select(
        *PLAYER_KEY, "n_entries", "n_ids", status.alias("status")
    )


def summary_fanout_audit(
    adp: DataFrame, projection_counts: DataFrame, roster: DataFrame
) -> DataFrame:
    """Find player-date keys that fan out to multiple summary rows, with the row count from each input."""
    combined = union_batches(
        add_constant_columns(adp.select(*PLAYER_DATE_KEY), n_adp=1, n_projections=0),
        add_constant_columns(projection_counts, n_adp=0),
    )
    key_counts = (
        with_normalized_name(combined)
        .groupBy(*PLAYER_DATE_KEY)
        .agg(
            F.sum("n_adp").alias("n_adp"), F.sum("n_projections").alias("n_projections")
        )
        .filter(col("n_adp") > 0)
        .withColumn("roster_team", normalize_team("team"))
    )
    roster_counts = (
        roster_entries(roster).groupBy(*PLAYER_KEY).agg(count("*").alias("n_roster"))
    )
    joined = join_on(
        key_counts,
        roster_counts,
        {"player": "player", "roster_team": "team", "position": "position"},
        "left",
    )
    n_summary = (
        col("n_adp") * greatest("n_projections", lit(1)) * greatest("n_roster", lit(1))
    )
    fanout_keys = joined.withColumn("n_summary", n_summary).filter(col("n_summary") > 1)
    return fanout_keys.drop("roster_team").fillna({"n_roster": 0})
