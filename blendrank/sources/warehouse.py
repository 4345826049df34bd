"""The warehouse directory, written by collection runs and read by the dashboard."""

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from blendrank.schemas import ADP_HISTORY, PROJECTIONS_HISTORY
from blendrank.sources.history import Dates, History, parse_origin
from blendrank.sources.quarantine import Quarantine, read_quarantine

log = logging.getLogger(__name__)

# Origin prefix for writes whose rows were parsed from page captures.
FROM_PAGES = "pages"

# Maps each history to its table name (in a directory or a database) and schema.
HISTORY_TABLES = {
    "projections": ("nfl_projections", PROJECTIONS_HISTORY),
    "adp": ("nfl_adp", ADP_HISTORY),
}


@dataclass(frozen=True)
class Warehouse:
    """The projections and ADP history tables.

    A snapshot's rejected records are quarantined under the history's name and replaced along with the snapshot.
    """

    spark: SparkSession
    root: str

    def history(self, name: str) -> History:
        table, schema = HISTORY_TABLES[name]
        return History(self.spark, f"{self.root}/{table}", schema)

    @property
    def projections(self) -> History:
        return self.history("projections")

    @property
    def adp(self) -> History:
        return self.history("adp")

    def quarantine(self, run: str = "full", strict: bool = False) -> Quarantine:
        return Quarantine(f"{self.root}/quarantine", run, strict)

    def rebuild(
        self, name: str, dates: Dates, build: Callable[..., DataFrame]
    ) -> list[dt.date]:
        """Rebuild snapshots from extracted rows using ``build(quarantine=...)`` and return the rebuilt dates.

        Snapshots loaded from page captures are skipped because the extracted rows are not their source.
        """
        history, dates = self.history(name), sorted(dates)
        for date, segments in history.pieces(dates).items():
            if any(
                parse_origin(segment).startswith(FROM_PAGES) for segment in segments
            ):
                log.warning(
                    "%s: %s came from pages and is not rebuilt from rows", name, date
                )
                dates.remove(date)
        if dates:
            quarantine = self.quarantine(name)
            # The build's final shuffle has already sized the partitions, so write without repartitioning.
            write = partial(history.replace, dates=dates, arranged=True)
            quarantine.store_beside(write, build(quarantine=quarantine), dates)
        return dates

    def refused(self) -> DataFrame:
        """Return the quarantined records from all runs."""
        return read_quarantine(self.spark, f"{self.root}/quarantine")
