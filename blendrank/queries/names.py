"""Queries for fuzzy name matching and entity resolution across sources."""

from pyspark.sql import DataFrame, SparkSession

from blendrank.plans import linking, spellings
from blendrank.sources.tables import Tables


def suggest_name_matches(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest baseline name for each sportsbook name that has no exact match."""
    tables = Tables(spark, data_dir)
    return spellings.suggest_name_matches(
        tables.prop_lines, tables.baseline_raw, max_distance
    )


def recovered_blends(
    spark: SparkSession, data_dir: str, max_distance: int = 1
) -> DataFrame:
    """Use the suggested name matches to recover blended scores dropped by the exact join."""
    tables = Tables(spark, data_dir)
    return spellings.recovered_blends(
        tables.prop_lines, tables.baseline_raw, max_distance
    )


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each player's name variants by name similarity and shared roster ids."""
    tables = Tables(spark, data_dir)
    return spellings.player_identity_clusters(
        [tables.prop_lines, tables.baseline_raw, tables.adp_raw], tables.players
    )


def link_players_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link every card and list row to its roster id, disambiguating shared names by team, position and stats."""
    tables = Tables(spark, data_dir)
    return linking.link_players(
        tables.prop_lines, tables.baseline_raw, tables.adp_raw, tables.players
    )
