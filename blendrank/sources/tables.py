"""Readers for the input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blendrank import schemas


@dataclass(frozen=True)
class Tables:
    """An input directory with one Parquet file or directory per table, named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def by_name(self, *tables: str) -> dict[str, DataFrame]:
        return {table: getattr(self, table) for table in tables}

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    @property
    def page_captures(self) -> DataFrame:
        """Captured HTML pages from the sportsbook, the ADP list and the baseline list."""
        return self._read("page_captures", schemas.PAGE_CAPTURES)

    @property
    def prop_lines(self) -> DataFrame:
        """Raw sportsbook prop lines, each with a player's season total for one stat as a string."""
        return self._read("prop_lines", schemas.PROP_LINES)

    @property
    def adp_raw(self) -> DataFrame:
        """Raw ADP rows, with the average draft position as a string."""
        return self._read("adp_raw", schemas.ADP_RAW)

    @property
    def baseline_raw(self) -> DataFrame:
        """Raw baseline rows, with eight projected stats as strings."""
        return self._read("baseline_raw", schemas.BASELINE_RAW)

    @property
    def players(self) -> DataFrame:
        """The external roster that provides player IDs."""
        return self._read("players", schemas.PLAYERS)

    @property
    def season_results(self) -> DataFrame:
        """Actual season stats for each player."""
        return self._read("season_results", schemas.SEASON_RESULTS)

    @property
    def league_rules(self) -> DataFrame:
        """Each league's size, starter slots and scoring weights."""
        return self._read("league_rules", schemas.LEAGUE_RULES)

    @property
    def pages(self) -> DataFrame:
        """Web pages from other sites."""
        return self._read("pages", schemas.PAGES)
