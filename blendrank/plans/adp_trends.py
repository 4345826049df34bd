"""ADP trends and change detection between draft list snapshots."""

import datetime as dt
from itertools import chain, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    create_map,
    isnotnull,
    lag,
    lit,
    try_element_at,
    unix_date,
    when,
    xxhash64,
)

from blendrank.functions.numbers import is_number, cast_number, round_for_comparison
from blendrank.functions.text import normalize_team
from blendrank.operators.ranking import with_ranks
from blendrank.operators.reshape import stack
from blendrank.operators.views import latest_date, filter_dates, snapshot_dates
from blendrank.plans.identity import with_normalized_name
from blendrank.sources.scratch import materialize


def adp_trends(adp: DataFrame) -> DataFrame:
    """Compute the best ADP and ranks, change since last listed and 7-day rolling mean per normalized name and date."""
    min_aggs = [
        F.min(name).alias(name) for name in ("adp", "overall_rank", "position_rank")
    ]
    daily = (
        with_normalized_name(adp.dropna(subset=["player", "adp"]))
        .groupBy("player", "date")
        .agg(*min_aggs)
    )
    player_window = Window.partitionBy("player").orderBy("day")
    trend_cols = {
        "adp_change": round_for_comparison(col("adp") - lag("adp").over(player_window)),
        "adp_mean_7d": avg("adp").over(player_window.rangeBetween(-6, 0)),
    }
    return (
        daily.withColumn("day", unix_date("date")).withColumns(trend_cols).drop("day")
    )


def adp_risers_and_fallers(adp_raw: DataFrame, days: int = 7) -> DataFrame:
    """Rank players by ADP improvement between the latest snapshot and the last one at least ``days`` days older."""
    is_valid = isnotnull("player") & is_number("adp")
    end_date = latest_date(adp_raw, is_valid)
    start_date = (
        latest_date(
            adp_raw.filter(col("date") <= end_date - dt.timedelta(days)), is_valid
        )
        if end_date
        else None
    )
    min_aggs = [
        F.min(when(col("date") == lit(date), cast_number("adp"))).alias(name)
        for name, date in (("adp_before", start_date), ("adp_now", end_date))
    ]
    pivoted = (
        filter_dates(adp_raw, [start_date, end_date])
        .filter(is_valid)
        .groupBy("player")
        .agg(*min_aggs)
        .dropna()
    )
    changes = materialize(
        pivoted.withColumn(
            "rise", round_for_comparison(col("adp_before") - col("adp_now"))
        )
    )
    return with_ranks(changes, "rise", {"rise_rank": []}, descending=True)


def draft_list_changes(adp_raw: DataFrame) -> DataFrame:
    """Detect players who were added, were removed or changed team between consecutive snapshots.

    Each row is emitted as the new state for its own date and the old state for the next, so a single aggregation
    compares all consecutive snapshots.
    """
    dates = snapshot_dates(adp_raw)
    next_date_map = create_map(*map(lit, chain.from_iterable(pairwise(dates)))).cast(
        "map<date, date>"
    )
    players = adp_raw.filter(isnotnull("player")).select(
        "player",
        normalize_team("team").alias("team"),
        "date",
        try_element_at(next_date_map, "date").alias("next_date"),
    )
    states = stack(
        players,
        ["player", "team"],
        "is_new",
        {True: {"date": "date"}, False: {"date": "next_date"}},
    )
    is_new = col("is_new")
    diff = (
        filter_dates(states, dates[1:])
        .groupBy(xxhash64("date", "player"), "date", "player")
        .agg(
            bool_and(is_new).alias("entered"),
            bool_and(~is_new).alias("left"),
            F.min(when(~is_new, col("team"))).alias("old_team"),
            F.min(when(is_new, col("team"))).alias("new_team"),
        )
    )
    change_type = (
        when(col("entered"), "entered")
        .when(col("left"), "left")
        .when(col("old_team") != col("new_team"), "team_changed")
    )
    return diff.select(
        "date", "player", change_type.alias("change"), "old_team", "new_team"
    ).dropna(subset="change")
