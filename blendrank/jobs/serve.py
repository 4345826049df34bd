"""Serve dashboard requests using only the warehouse and the roster."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from blendrank.football import PLAYER_KEY
from blendrank.jobs.dashboard_tables import DashboardTables
from blendrank.operators.columns import select_columns
from blendrank.operators.views import search_many, sorted_page
from blendrank.plans import dashboard
from blendrank.sources.warehouse import Warehouse

REQUESTS = (
    "projections_board",
    "adp_board",
    "board_search",
    "board_sorted_page",
    "player_trend",
    "player_directory",
    "lookup_player_ids",
)


@dataclass(frozen=True)
class StoredDashboard:
    """Dashboard queries that re-read the warehouse on every request, so newly loaded dates are visible immediately.

    Boards read one date. Trends and lookups read :class:`DashboardTables`, falling back to the history tables only for
    missing dates. If ``roster`` is omitted, the roster from the last table update is used, which avoids comparing them.
    """

    warehouse: Warehouse
    roster: DataFrame | None = None

    def answer(self, request: str, **parameters: object) -> DataFrame:
        """Dispatch one of the ``REQUESTS`` by name and return its result."""
        if request not in REQUESTS:
            raise ValueError(f"unknown request {request!r}; choose from {REQUESTS}")
        return getattr(self, request)(**parameters)

    def projections_board(
        self, columns: Sequence[str] = dashboard.PROJECTIONS_BOARD
    ) -> DataFrame:
        return select_columns(self._latest("projections"), columns)

    def adp_board(self, columns: Sequence[str] = dashboard.ADP_BOARD) -> DataFrame:
        return select_columns(self._latest("adp"), columns)

    def board_search(
        self,
        texts: Sequence[str],
        columns: Sequence[str] = PLAYER_KEY,
        shown: Sequence[str] = dashboard.ADP_BOARD,
    ) -> DataFrame:
        return select_columns(
            search_many(self._latest("adp"), texts, columns), ["search_text", *shown]
        )

    def board_sorted_page(
        self,
        order_by: Sequence[str],
        page: int = 1,
        page_size: int = 10,
        shown: Sequence[str] = dashboard.PROJECTIONS_BOARD,
    ) -> DataFrame:
        return sorted_page(self.projections_board(shown), order_by, page, page_size)

    def player_trend(self, player: str) -> DataFrame:
        return DashboardTables(self.warehouse).player_trend(player, self.roster)

    def player_directory(self) -> DataFrame:
        return DashboardTables(self.warehouse).player_directory(self.roster)

    def lookup_player_ids(self, players: Collection[str] | None = None) -> DataFrame:
        return dashboard.lookup_player_ids(self.player_directory(), players)

    def _latest(self, name: str) -> DataFrame:
        history = self.warehouse.history(name)
        return history.read(history.dates()[-1:])
