"""HTML field selectors for the three sources. Update this file when a site changes its markup."""

from blendrank.functions.markup import Layout, Selector

ROWS_PER_PAGE = 50


def _cell_selector(css_class: str, title: str | None = None) -> Selector:
    return Selector(
        "div", f"jsx-2810852873 table--cell {css_class} tar sortable", title
    )


# Tags, classes and titles must match the sites' markup exactly.
_PLAYER_SELECTORS = {
    "player": Selector("a", "AnchorLink link clr-link pointer"),
    "team": Selector("span", "playerinfo__playerteam"),
    "position": Selector("span", "playerinfo__playerpos ttu"),
}
LAYOUTS = {
    "lines": Layout(
        card=Selector("div", "sportsbook-event-accordion__wrapper expanded"),
        fields={
            "player": Selector("a"),
            "label": Selector("div", "sportsbook-outcome-cell__label-line-container"),
        },
    ),
    "adp": Layout(
        fields={**_PLAYER_SELECTORS, "adp": _cell_selector("sortedAscending adp")}
    ),
    "baseline": Layout(
        fields={
            **_PLAYER_SELECTORS,
            "pass_tds": _cell_selector("stat-td", "TD Pass"),
            "pass_yards": _cell_selector("stat-yds", "Passing Yards"),
            "ints": _cell_selector("stat-int", "Interceptions Thrown"),
            "rush_yards": _cell_selector("stat-yds", "Rushing Yards"),
            "rush_tds": _cell_selector("stat-td", "TD Rush"),
            "receptions": _cell_selector("stat-rec", "Each reception"),
            "rec_yards": _cell_selector("stat-yds", "Receiving Yards"),
            "rec_tds": _cell_selector("stat-td", "TD Reception"),
        }
    ),
}
