"""Fuzzy matching and entity resolution for player names that are spelled differently across sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    lower,
    nullif,
)

from blendrank.football import PLAYER_DATE_KEY
from blendrank.functions.text import name_key, normalize_name
from blendrank.operators.components import connected_components
from blendrank.operators.edit_distance import edit_distance_join
from blendrank.operators.joins import join_on, merge_join
from blendrank.operators.reshape import first_per_key, union_batches
from blendrank.plans.projections import players_with_lines, unpaired_projections
from blendrank.sources.scratch import materialize


def suggest_name_matches(
    lines: DataFrame, baseline: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest baseline name for each sportsbook name missing from the baseline, ignoring case and periods.

    ``n_nearest`` counts the names at that edit distance. Ties resolve to the first name in sort order.
    """
    all_names = union_batches(
        lines.select("player", lit(False).alias("listed")),
        baseline.select("player", lit(True).alias("listed")),
    )
    names = (
        all_names.filter(isnotnull("player"))
        .groupBy("player")
        .agg(bool_or("listed").alias("listed"))
    )
    names = materialize(names.withColumn("folded", lower(normalize_name("player"))))
    unmatched = names.filter(~col("listed"))
    candidates = (
        names.filter("listed")
        .groupBy(col("folded").alias("candidate"))
        .agg(F.min("player").alias("suggestion"), count("*").alias("n_spellings"))
    )
    by_distance = (
        edit_distance_join(
            unmatched.select("folded").distinct(),
            candidates.select("candidate"),
            max_distance,
        )
        .join(candidates, "candidate")
        .groupBy("folded", "distance")
        .agg(
            F.min("suggestion").alias("suggestion"),
            F.sum("n_spellings").alias("n_nearest"),
        )
    )
    nearest = first_per_key(by_distance, ["folded"], ["distance"])
    return unmatched.join(nearest, "folded").select(
        "player", "suggestion", "distance", "n_nearest"
    )


def recovered_blends(
    lines: DataFrame, baseline: DataFrame, max_distance: int = 1
) -> DataFrame:
    """Recover blended scores that are missing only because the sportsbook spells a player's name differently.

    A name missing from the baseline is replaced by its suggested match, unless there is a tie. Returns one row per
    player and date whose cards all use such spellings, with the maximum score of each forecast.
    """
    suggestions = suggest_name_matches(lines, baseline, max_distance).filter(
        col("n_nearest") == 1
    )
    corrected_lines = lines.join(materialize(suggestions), "player").withColumn(
        "player", col("suggestion")
    )
    blended = unpaired_projections(corrected_lines, baseline, only_blended=True)
    max_scores = [
        F.max(name).alias(name)
        for name in ("espn_projections_l1", "vegas_projections_l1")
    ]
    return merge_join(
        blended.groupBy(*PLAYER_DATE_KEY).agg(*max_scores),
        players_with_lines(lines),
        ["player", "date"],
        "anti",
    )


def player_identity_clusters(
    sources: Sequence[DataFrame], roster: DataFrame
) -> DataFrame:
    """Cluster name spellings and return each with its cluster's size and first name in sort order.

    Two spellings are linked if they differ only in case, punctuation and whitespace, or share a roster id.
    Clusters are the connected components of these links.
    """
    # Spellings with the same key share a node. A punctuation-only name has an empty key, so the name itself is used.
    node = coalesce(nullif(name_key("name"), lit("")), "name").alias("node")
    entries = roster.select(col("display_name").alias("name"), "gsis_id")
    all_names = union_batches(
        entries.select("name"),
        *(source.select(col("player").alias("name")) for source in sources)
    )
    names = all_names.dropna().distinct().select("name", node)

    # Linking each of an id's nodes to its minimum node gives the same components as linking every pair.
    id_nodes = entries.dropna().select("gsis_id", node)
    hubs = id_nodes.groupBy("gsis_id").agg(F.min("node").alias("hub"))
    components = connected_components(
        join_on(id_nodes, hubs, ["gsis_id"]).select("node", "hub")
    )

    members = names.join(components, "node", "left").select(
        "name", coalesce("component", "node").alias("cluster")
    )
    members = materialize(members)
    clusters = members.groupBy("cluster").agg(
        F.min("name").alias("cluster_name"), count("*").alias("n_names")
    )
    return join_on(members, clusters, ["cluster"]).drop("cluster")
