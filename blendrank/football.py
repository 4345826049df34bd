"""Projected stats and fantasy scoring rules."""

from collections.abc import Mapping

Weights = Mapping[str, float]
Leagues = Mapping[str, Weights]

# Maps each stat to the label that the sportsbook uses for its lines.
LABELS = {
    "pass_tds": "Pass_TDs",
    "pass_yards": "Pass_Yards",
    "ints": "Ints",
    "rush_yards": "Rush_Yards",
    "rush_tds": "Rush_TDs",
    "receptions": "Receptions",
    "rec_yards": "Rec_Yards",
    "rec_tds": "Rec_TDs",
}
STATS = tuple(LABELS)

# Points per unit of each stat in the two default leagues, listed in summation order.
LEAGUES: Leagues = {
    "l1": {
        "ints": -2,
        "pass_tds": 6,
        "pass_yards": 0.04,
        "rec_tds": 6,
        "rec_yards": 0.1,
        "receptions": 0.5,
        "rush_tds": 6,
        "rush_yards": 0.1,
    },
    "l2": {
        "ints": -2,
        "pass_tds": 4,
        "pass_yards": 0.04,
        "rec_tds": 6,
        "rec_yards": 0.1,
        "receptions": 1,
        "rush_tds": 6,
        "rush_yards": 0.1,
    },
}

# Maps each starting position to the league rules column that holds its slot count.
STARTER_SLOTS = {"QB": "qb_slots", "RB": "rb_slots", "WR": "wr_slots", "TE": "te_slots"}

# The sources have no player ID, so these three columns form a composite key.
PLAYER_KEY = ("player", "team", "position")

# Identifies a player on a given date in a history table.
PLAYER_DATE_KEY = (*PLAYER_KEY, "date")

# Grouping key for blending and ranking, unless a day's runs are processed separately.
DATE_KEY = ("date",)
