"""Normalize the player name and team join keys shared by the history tables and the roster."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from blendrank.functions.text import normalize_name, normalize_team


def with_normalized_name(df: DataFrame) -> DataFrame:
    return df.withColumn("player", normalize_name("player"))


def with_roster_team(df: DataFrame) -> DataFrame:
    return df.withColumn("team", normalize_team("team"))


def filter_by_player(df: DataFrame, player: str, column: str = "player") -> DataFrame:
    """Filter to rows whose normalized name (periods removed) equals ``player``."""
    return df.filter(normalize_name(column) == lit(player))


def roster_entries(roster: DataFrame) -> DataFrame:
    """Rename roster columns to match the list tables and strip periods from player names."""
    name = normalize_name("display_name").alias("player")
    team = col("team_abbr").alias("team")
    return roster.select(name, team, "position", "gsis_id")
